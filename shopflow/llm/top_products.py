"""Exact search for the highest inner products, longest vectors first.

Rows are kept in blocks by descending length. A query's score is at most its
length times the row's, so blocks of short rows are never read for queries that
already have better results. Within a block, products are added up over rotated
coordinates, those of largest variance first: what is still missing is at most
the product of the two remaining lengths, and pairs that cannot reach the
query's lowest wanted score are given up early. What remains gets its exact
integer score.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopflow.functions.arrays import highest
from shopflow.llm.vector_blocks import (
    BLOCK_ROWS,
    QUERY_BLOCK_ROWS,
    in_blocks,
    integer_vectors,
    matrix,
    partitions_for,
    products,
    search_blocks,
)
from shopflow.llm.vectors import common_dimension
from shopflow.session import materialize

#: Rows that the rotation is learned from and that give every query its first lower bound.
SAMPLE_ROWS = 4096
#: Shares of the coordinates after which pairs are given up.
STAGES = (0.25, 0.75, 1.0)

NO_SCORE = np.iinfo(np.int64).min


def rotation(sample: np.ndarray) -> np.ndarray:
    """The right singular vectors of ``sample``, those of the largest values first."""
    return np.linalg.svd(sample.astype(np.float64), full_matrices=True)[2].T


def lowest_wanted(ids: np.ndarray, values: np.ndarray, sample_ids: np.ndarray, sample: np.ndarray, k: int) -> np.ndarray:
    """Each query's ``k``-th best score within the sample, which bounds the one among all rows."""
    sample_ids, first = np.unique(sample_ids, return_index=True)
    if len(sample_ids) <= k:
        return np.full(len(ids), NO_SCORE)
    scores = products(values, sample[first])
    scores[ids[:, None] == sample_ids] = NO_SCORE
    return np.partition(scores, -k, axis=1)[:, -k]


class Rotated:
    """Vectors in rotated coordinates, with the length that remains after each stage."""

    def __init__(self, values: np.ndarray, axes: np.ndarray):
        self.turned = values.astype(np.float64) @ axes
        self.ends = [max(1, round(share * len(axes))) for share in STAGES]
        squares = np.cumsum(self.turned[:, ::-1] ** 2, axis=1)[:, ::-1]
        squares = np.hstack([squares, np.zeros((len(values), 1))])
        self.rest = np.sqrt(squares[:, self.ends])
        self.length = np.sqrt(squares[:, 0])


def reaching(queries: Rotated, rows: Rotated, lows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of all pairs whose score may be at least the query's low."""
    # Scores are integers, so half of one leaves room for rounding.
    wanted = lows - 0.5 - 1e-12 * queries.length * rows.length.max(initial=0.0)
    at = np.flatnonzero(queries.length * rows.length.max(initial=0.0) >= wanted)
    among = np.arange(len(rows.length))
    partial, start = np.zeros((len(at), len(among))), 0
    for stage, end in enumerate(queries.ends):
        partial += queries.turned[at, start:end] @ rows.turned[among, start:end].T
        live = partial + np.outer(queries.rest[at, stage], rows.rest[among, stage]) >= wanted[at, None]
        left, right = live.any(axis=1), live.any(axis=0)
        if left.mean() < 0.5 or right.mean() < 0.5:
            at, among, partial, live = at[left], among[right], partial[np.ix_(left, right)], live[np.ix_(left, right)]
        if not len(at):
            break
        start = end
    pairs = np.nonzero(live) if len(at) else (np.zeros(0, int), np.zeros(0, int))
    return at[pairs[0]], among[pairs[1]]


class TopScores:
    """The best rows found so far for each query of a block."""

    def __init__(self, block: dict[str, bytes], axes: np.ndarray, k: int):
        self.axes, self.k = axes, k
        self.rows = np.frombuffer(block["query_row"], np.int64)
        self.ids = np.frombuffer(block["query_id"], np.int64)
        self.values = np.frombuffer(block["query_values"], np.int32).reshape(len(self.ids), -1)
        self.lows = np.frombuffer(block["query_low"], np.int64).copy()
        self.rotated = Rotated(self.values, axes)
        self.best = [np.zeros(0, np.int64)] * 3

    def add(self, rows: dict[str, bytes]) -> None:
        ids = np.frombuffer(rows["id"], np.int64)
        values = np.frombuffer(rows["values"], np.int32).reshape(len(ids), -1)
        query, row = reaching(self.rotated, Rotated(values, self.axes), self.lows)
        other = self.ids[query] != ids[row]
        query, row = query[other], row[other]
        scores = np.einsum("ij,ij->i", self.values[query], values[row], dtype=np.int64)
        found = [np.concatenate(c) for c in zip(self.best, (query, ids[row], scores), strict=True)]
        at = highest(*found, self.k)
        self.best = [c[at] for c in found]
        counts = np.bincount(self.best[0], minlength=len(self.ids))
        full = np.flatnonzero(counts == self.k)
        self.lows[full] = np.maximum(self.lows[full], self.best[2][np.cumsum(counts)[full] - 1])

    def found(self) -> list[np.ndarray]:
        query, ids, scores = self.best
        return [self.rows[query], self.ids[query], ids, scores]


def top_products(
    rows: DataFrame, queries: DataFrame, k: int = 20, scale: int = 64, id_column: str = "vec_id", vector: str = "embedding"
) -> DataFrame:
    """The ``k`` of ``rows`` with the highest inner product with each of ``queries``, exactly.

    Components are first multiplied by ``scale`` and rounded down, so scores are
    integers. Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``;
    ties go to smaller ids. Rows with the query's own id are left out, and of
    rows that share an id the best counts. Each copy of a repeated query gets
    its own list. Rows without an id, and vectors that are null, of an unusual
    length or hold a null or non-finite component, take no part; an empty table
    gives no rows. Other columns are ignored.
    """
    spark = rows.sparkSession
    dimension, count = common_dimension(rows, vector), rows.count()
    if not dimension:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")

    def measured(df: DataFrame) -> DataFrame:
        squares = F.aggregate("values", F.lit(0).cast("long"), lambda total, x: total + x.cast("long") * x.cast("long"))
        vectors = integer_vectors(df, dimension, scale, id_column, vector)
        return vectors.withColumn("length", F.sqrt(squares.cast("double")))

    chance = F.pmod(F.xxhash64(id_column), F.lit(1 << 30)) / float(1 << 30)
    sample = measured(rows.where(chance < 1.2 * SAMPLE_ROWS / max(count, 1))).limit(SAMPLE_ROWS).toArrow()
    known = spark.sparkContext.broadcast((matrix(sample["id"]), matrix(sample["values"]).reshape(-1, dimension)))
    axes = spark.sparkContext.broadcast(rotation(known.value[1]))

    def with_lows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            low = lowest_wanted(matrix(batch["id"]), matrix(batch["values"]), *known.value, k)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(low)], names=["id", "values", "length", "low"])

    order = [F.desc("length"), F.col("values"), F.col("id")]
    by_length = measured(rows).repartitionByRange(partitions_for(count, BLOCK_ROWS), *order).sortWithinPartitions(*order)
    # One copy more than wanted, as a query's own row is left out.
    stored = in_blocks(by_length, BLOCK_ROWS, copies=k + 1, summaries={"longest": ("length", np.max)})
    asked = measured(queries).repartition(partitions_for(queries.count(), QUERY_BLOCK_ROWS))
    asked = asked.mapInArrow(with_lows, "id long, values array<int>, length double, low long")
    needed = F.when(F.col("length") > 0, (F.col("low") - 0.5) / F.col("length")).otherwise(0.0)
    asked = asked.withColumn("needed", needed).withColumn("row", F.monotonically_increasing_id())
    asked = in_blocks(asked, QUERY_BLOCK_ROWS, summaries={"shortest": ("needed", np.min)})
    found = search_blocks(
        materialize(asked),
        materialize(stored),
        lambda block: TopScores(block, axes.value, k),
        "row long, query_id long, vec_id long, score long",
        # A little less than needed, for rounding.
        F.col("longest") * (1 + 1e-9) >= F.col("query_shortest"),
    )
    best = found.groupBy("row", "query_id", "vec_id").agg(F.max("score").alias("score"))
    rank = F.row_number().over(Window.partitionBy("row").orderBy(F.desc("score"), "vec_id"))
    return best.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
