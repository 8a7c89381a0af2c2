"""Exact searches and codes of integer vectors against brute force, on small made-up vectors."""

import hashlib

import numpy as np
import pytest

from shopflow.llm import hard_negatives, top_products, vector_codes

ODD = [None, [1.0] * 15, [None, *[1.0] * 15], [float("nan"), *[1.0] * 15], [float("inf"), *[1.0] * 15]]
COLUMNS = "vec_id long, embedding array<double>, label int, rank string, score double"


def vectors(seed, lengths=(0.2, 3.0)):
    """Vectors of very different lengths in groups, many of them equal, and the zero vector."""
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(10, 16))
    near = [c * rng.uniform(*lengths) + rng.normal(size=16) * 0.2 for c in centres for _ in range(12)]
    return np.array([*near, *[near[3]] * 40, *near[50:70], *rng.normal(size=(60, 16)), np.zeros(16)])


def table(spark, values):
    rows = [(i, v.tolist(), i % 4 if i % 50 else None, "x", 0.5) for i, v in enumerate(values)]
    rows += [(len(values) + i, v, 1, "x", None) for i, v in enumerate(ODD)]
    return spark.createDataFrame([*rows, (None, [1.0] * 16, 1, None, None)], COLUMNS)


@pytest.fixture(params=[None, 16], ids=["large blocks", "small blocks"])
def blocks(request, monkeypatch):
    """Also runs with so small blocks that every search meets many of them."""
    if request.param:
        for module in (top_products, hard_negatives):
            monkeypatch.setattr(module, "BLOCK_ROWS", request.param)
            monkeypatch.setattr(module, "QUERY_BLOCK_ROWS", request.param // 2)


def ranked(ids, scores, own):
    order = np.lexsort((ids, -scores))
    return order[ids[order] != own]


def test_highest_products_equal_brute_force(spark, blocks):
    values = vectors(5)
    df = table(spark, values)
    found = top_products.top_products(df, df.where("vec_id % 6 = 0"), k=7).collect()
    whole, ids = np.floor(values * 64).astype(int), np.arange(len(values))
    want = []
    for i in range(0, len(values), 6):
        scores = whole @ whole[i]
        want += [(i, r + 1, int(j), int(scores[j])) for r, j in enumerate(ranked(ids, scores, i)[:7])]
    assert sorted(map(tuple, found)) == sorted(want)


def test_repeated_rows_count_once_and_repeated_queries_get_lists_of_their_own(spark):
    df = table(spark, vectors(6)[:40])
    query = df.where("vec_id = 7")
    once = sorted(map(tuple, top_products.top_products(df, query, k=5).collect()))
    again = top_products.top_products(df.unionAll(df), query.unionAll(query), k=5).collect()
    assert sorted(map(tuple, again)) == sorted(once * 2)


def test_few_or_no_rows(spark):
    df = table(spark, vectors(7)[:4])
    assert top_products.top_products(df, df).count() == 12
    empty = df.limit(0)
    assert top_products.top_products(empty, empty).collect() == []
    assert top_products.top_products(df, empty).collect() == []
    assert hard_negatives.hard_negatives(empty, empty).collect() == []
    assert vector_codes.compressed(empty).collect() == []


def test_hard_negatives_equal_brute_force(spark, blocks):
    values = vectors(8)
    df = table(spark, values)
    found = hard_negatives.hard_negatives(df, df.where("vec_id % 5 = 0"), positives=3, negatives=4, percent=(20, 85)).collect()
    ids = np.array([i for i in range(len(values)) if i % 50])
    whole, labels = np.floor(values[ids] * 256).astype(int), ids % 4
    want = []
    for a in np.flatnonzero(ids % 5 == 0):
        scores = whole @ whole[a]
        order = ranked(ids, scores, ids[a])
        other = order[labels[order] != labels[a]]
        for p in order[labels[order] == labels[a]][:3]:
            near = other[(20 * scores[p] <= 100 * scores[other]) & (100 * scores[other] <= 85 * scores[p])][:4]
            want += [tuple(map(int, (ids[a], ids[p], r + 1, ids[n], scores[p], scores[n]))) for r, n in enumerate(near)]
    assert want and sorted(map(tuple, found)) == sorted(want)


def test_zero_vectors_take_part(spark):
    df = spark.createDataFrame([(i, [0.0, 0.0], i % 2) for i in range(3)], "vec_id long, embedding array<double>, label int")
    assert sorted(map(tuple, top_products.top_products(df, df, k=1).collect())) == [(0, 1, 1, 0), (1, 1, 0, 0), (2, 1, 0, 0)]
    assert sorted(map(tuple, hard_negatives.hard_negatives(df, df).collect())) == [(0, 2, 1, 1, 0, 0), (2, 0, 1, 1, 0, 0)]


def test_an_anchor_alone_with_its_label_has_no_negatives(spark):
    rows = [(1, [1.0, 0.0], 1), (2, [0.9, 0.1], 2), (3, [0.8, 0.1], 2)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    assert [r["anchor_id"] for r in hard_negatives.hard_negatives(df, df, percent=(10, 200)).collect()] == [2, 3]


@pytest.mark.parametrize("count", [3, 200])
def test_codes_equal_plain_rounds(spark, count):
    values = vectors(9)[:count]
    found = sorted(tuple(r) for r in vector_codes.compressed(table(spark, values), parts=5, entries=20).collect())
    whole = np.floor(values * 256).astype(int)
    slices = [slice(0, 4), slice(4, 7), slice(7, 10), slice(10, 13), slice(13, 16)]
    books = [whole[:20, s].copy() for s in slices]

    def assigned():
        gaps = [((whole[:, None, s] - b) ** 2).sum(axis=2) for s, b in zip(slices, books, strict=True)]
        return np.array([g.argmin(axis=1) for g in gaps]), sum(g.min(axis=1) for g in gaps)

    for _ in range(2):
        for s, book, chosen in zip(slices, books, assigned()[0], strict=True):
            for entry in set(chosen.tolist()):
                members = whole[chosen == entry, s]
                book[entry] = members.sum(axis=0) // len(members)
    codes, errors = assigned()
    digest = hashlib.sha256(",".join(str(x) for b in books for x in b.ravel().tolist()).encode()).hexdigest()
    labels = [i % 4 if i % 50 else None for i in range(count)]
    want = [
        (i, bytes(codes[:, i].tolist()).hex(), int(errors[i]), int(sum(e for e, l in zip(errors, labels, strict=True) if l == labels[i])), digest)
        for i in range(count)
    ]
    assert found == want
