"""Nearest neighbours and vector links against brute force."""

import numpy as np
import pytest

from shopflow.llm import neighbours, vector_links

ODD = [None, [0.0] * 16, [1.0] * 15, [None, *[1.0] * 15], [float("nan"), *[1.0] * 15], [float("inf"), *[1.0] * 15]]


def vectors(seed, groups=12, size=25):
    """Groups of near and equal vectors among unrelated ones."""
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(groups, 16))
    near = [c * rng.uniform(0.5, 2) + rng.normal(size=16) * 0.12 for c in centres for _ in range(size)]
    return np.round([*near, *near[:20], *rng.normal(size=(100, 16))], 3)


def table(spark, values):
    rows = [(i, v.tolist(), i % 3 if i % 50 else None, "x") for i, v in enumerate(values)]
    rows += [(len(values) + i, v, 1, "x") for i, v in enumerate(ODD)]
    return spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int, rank string")


def test_neighbours_are_found_and_ranked(spark):
    values = vectors(1)
    df = table(spark, values)
    found = neighbours.nearest(df, df.where("vec_id % 7 = 0"), k=10).collect()
    lists = {}
    for query, rank, other, score in sorted(tuple(r) for r in found):
        assert rank == len(lists.setdefault(query, [])) + 1
        lists[query].append((score, other))
    assert set(lists) == set(range(0, len(values), 7))
    hits = 0
    for query, ranked in lists.items():
        distances = np.sqrt(((values - values[query]) ** 2).sum(axis=1))
        want = sorted((d, i) for i, d in enumerate(distances.tolist()) if i != query)[:10]
        assert ranked == sorted(ranked) and len(ranked) == 10
        assert all(score == distances[other] for score, other in ranked)
        hits += len(set(ranked) & set(want))
    assert hits >= 0.9 * 10 * len(lists)


def test_small_tables_return_all_candidates(spark):
    df = table(spark, vectors(2)[:4])
    assert neighbours.nearest(df, df).count() == 12
    assert neighbours.nearest(df.limit(0), df.limit(0)).collect() == []


@pytest.mark.parametrize("piece_rows, repeats", [(vector_links.PIECE_ROWS, 1), (vector_links.PIECE_ROWS, 3), (6, 3)])
def test_links_equal_brute_force(spark, monkeypatch, piece_rows, repeats):
    monkeypatch.setattr(vector_links, "PIECE_ROWS", piece_rows)
    # Repeated components keep all cosines and make vectors of several blocks.
    values = np.tile(vectors(3), repeats)
    df = table(spark, values)
    found = {r["vec_id"]: tuple(r)[1:] for r in vector_links.linked_vectors(df, 0.93).collect()}
    units = values / np.linalg.norm(values, axis=1, keepdims=True)
    labels = np.array([i % 3 if i % 50 else -1 for i in range(len(values))])
    linked = (units @ units.T >= 0.93) & (labels[:, None] == labels) & (labels >= 0)
    np.fill_diagonal(linked, False)
    groups = np.arange(len(values))
    for _ in values:
        groups = np.minimum(groups, np.where(linked, groups, len(values)).min(axis=1))
    assert linked.sum() > 500
    for i in range(len(values)):
        assert found[i] == (linked[i].sum(), groups[i], groups[i] == i, groups[i] == i)
    for i in range(len(values), len(values) + len(ODD)):
        assert found[i] == (0, i, True, True)


def test_the_smallest_id_of_a_group_is_kept_each_time_it_occurs(spark):
    rows = [(100, [1.0, 0.0], 1), (100, [1.0, 0.0], 1), (200, [1.0, 0.01], 1)]
    found = vector_links.linked_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int"), 0.93)
    marks = sorted((r["vec_id"], r["kept"], r["first"]) for r in found.collect())
    assert marks == [(100, True, False), (100, True, True), (200, False, False)]


def test_each_copy_of_a_query_has_different_neighbours(spark):
    df = table(spark, vectors(4))
    query = df.where("vec_id = 7")
    once = sorted(map(tuple, neighbours.nearest(df, query).collect()))
    again = neighbours.nearest(df.unionAll(df), query.unionAll(query)).collect()
    assert len({other for _, _, other, _ in once}) == 10
    assert sorted(map(tuple, again)) == sorted(once * 2)


def test_links_of_an_empty_table(spark):
    assert vector_links.linked_vectors(table(spark, vectors(1)).limit(0), 0.93).collect() == []


def test_repeated_and_missing_ids_give_one_result_a_row(spark):
    a, b, c = [1.0, 0.0, 0.0, 0.0], [0.0, 1.0, 0.0, 0.0], [0.0, 0.0, 1.0, 0.0]
    rows = [(5, a, 1)] * 3 + [(4, a, 1), (5, b, 1), (None, b, 1), (None, c, 1), (5, None, 1), (5, a, None)]
    found = vector_links.linked_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int"), 0.93)
    want = [(5, 3, 4, False, False)] * 3 + [(4, 3, 4, True, True), (5, 1, 5, True, True), (None, 1, 5, False, False)]
    want += [(None, 0, None, True, True)] + [(5, 0, 5, True, True)] * 2
    assert sorted(map(tuple, found.collect()), key=str) == sorted(want, key=str)
