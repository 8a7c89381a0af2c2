"""The most similar users against a comparison of all pairs, on made-up vectors."""

from __future__ import annotations

import numpy as np
import pytest
from shopflow.plans import profile_reports as P

COLUMNS = "user_id long, features array<double>"


def best_cosines(vectors: np.ndarray, k: int) -> np.ndarray:
    lengths = np.linalg.norm(vectors, axis=1, keepdims=True)
    units = np.where(lengths < 1e-10, 0.0, vectors / np.maximum(lengths, 1e-10))
    cosines = units @ units.T
    np.fill_diagonal(cosines, -2.0)
    return -np.sort(-cosines, axis=1)[:, :k]


def checked(found, vectors: np.ndarray, k: int, tolerance: float) -> None:
    lists = {}
    for r in sorted(found, key=lambda r: (r["user_id"], r["rank"])):
        assert r["rank"] == len(lists.setdefault(r["user_id"], [])) + 1
        a, b = vectors[r["user_id"]], vectors[r["similar_id"]]
        length = np.linalg.norm(a) * np.linalg.norm(b)
        assert r["cosine"] == pytest.approx(a @ b / length if length > 1e-20 else 0.0, abs=1e-9)
        lists[r["user_id"]].append((r["similar_id"], r["cosine"]))
    best = best_cosines(vectors, k)
    assert set(lists) == set(range(len(vectors)))
    for user, ranked in lists.items():
        ids = [other for other, _ in ranked]
        assert len(set(ids)) == len(ids) == k and user not in ids
        assert (np.array([c for _, c in ranked]) >= best[user] - tolerance - 1e-9).all()


def test_saved_profiles(spark, sf0001):
    found = P.similar_users(spark, sf0001).collect()
    vectors = sorted((r["user_id"], r["features"]) for r in P.feature_vectors(spark, sf0001).collect())
    place = {user: i for i, (user, _) in enumerate(vectors)}
    renamed = [r.asDict() | {"user_id": place[r["user_id"]], "similar_id": place[r["similar_id"]]} for r in found]
    checked(renamed, np.array([v for _, v in vectors]), 10, 0.001)
