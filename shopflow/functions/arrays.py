"""Helpers on numpy arrays for tasks that handle many rows at a time."""

from __future__ import annotations

import numpy as np


def first_copies(ids: np.ndarray, others: list[np.ndarray], copies: int) -> np.ndarray:
    """Of rows sorted by ``others`` and id, the positions of the first ``copies`` ids with the same ``others``."""
    starts = np.ones(len(ids), bool)
    starts[1:] = False
    for column in others:
        differs = column[1:] != column[:-1]
        starts[1:] |= differs.any(axis=1) if differs.ndim > 1 else differs
    new_id = starts.copy()
    new_id[1:] |= ids[1:] != ids[:-1]
    kept = np.flatnonzero(new_id)
    run = np.flatnonzero(starts[kept])
    place = np.arange(len(kept)) - np.repeat(run, np.diff(np.append(run, len(kept))))
    return kept[place < copies]


def highest(groups: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Positions of the ``k`` highest scores of each group, ties to smaller ids, each id once; sorted by group."""
    order = np.lexsort((-scores, ids, groups))
    new = np.ones(len(order), bool)
    new[1:] = (groups[order][1:] != groups[order][:-1]) | (ids[order][1:] != ids[order][:-1])
    order = order[new]
    order = order[np.lexsort((ids[order], -scores[order], groups[order]))]
    sizes = np.unique(groups[order], return_counts=True)[1]
    rank = np.arange(len(order)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    return order[rank < k]
