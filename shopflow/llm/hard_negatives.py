"""Hard negatives: vectors of other labels that score just below an anchor's positives.

Every vector keeps its angles to a few reference directions. Two vectors whose
angles to one direction are ``a`` and ``b`` are themselves between ``|a - b|``
and ``a + b`` apart, which bounds their cosine and, times their lengths, their
score. Only rows whose bounds overlap a range of scores that an anchor still
asks for are scored, in exact integers. The anchors first look for their
positives, whose scores then give the ranges for the negatives.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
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

#: Rows that the reference directions are chosen from, and their number.
SAMPLE_ROWS = 4096
DIRECTIONS = 8

ALL_SCORES = {"low": -(1 << 63), "high": (1 << 63) - 1}


def reference_directions(sample: np.ndarray) -> np.ndarray:
    """Unit vectors of the sample that lie far apart: each is the one farthest from those before it."""
    lengths = np.linalg.norm(sample, axis=1)
    units = sample[lengths > 0] / lengths[lengths > 0, None]
    if not len(units):
        return np.eye(1, sample.shape[1])
    chosen = units[:1]
    while len(chosen) < DIRECTIONS:
        nearest = (units @ chosen.T).max(axis=1)
        chosen = np.vstack([chosen, units[nearest.argmin()]])
    return chosen


def angles_to(values: np.ndarray, directions: np.ndarray) -> np.ndarray:
    """Each vector's angle to each direction; a right one for the zero vector, whose scores are all 0."""
    lengths = np.linalg.norm(values.astype(np.float64), axis=1, keepdims=True)
    return np.arccos(np.clip(values @ directions.T / np.where(lengths > 0, lengths, 1.0), -1.0, 1.0))


class Rows:
    """A block of vectors with their labels and stored angles."""

    def __init__(self, block: dict[str, bytes], side: str = ""):
        self.ids = np.frombuffer(block[f"{side}id"], np.int64)
        self.labels = np.frombuffer(block[f"{side}label"], np.int64)
        self.values = np.frombuffer(block[f"{side}values"], np.int32).reshape(len(self.ids), -1)
        self.angles = np.frombuffer(block[f"{side}angles"]).reshape(len(self.ids), -1)
        self.lengths = np.linalg.norm(self.values.astype(np.float64), axis=1)


def score_bounds(anchors: Rows, rows: Rows) -> tuple[np.ndarray, np.ndarray]:
    """The lowest and highest score that each pair can have, by its angles."""
    lowest, highest_cosine = np.full((len(anchors.ids), len(rows.ids)), -1.0), np.ones((len(anchors.ids), len(rows.ids)))
    for a, b in zip(anchors.angles.T, rows.angles.T, strict=True):
        cosines, sines = np.outer(np.cos(a), np.cos(b)), np.outer(np.sin(a), np.sin(b))
        np.maximum(lowest, cosines - sines, out=lowest)
        np.minimum(highest_cosine, cosines + sines, out=highest_cosine)
    lengths = np.outer(anchors.lengths, rows.lengths)
    # Scores are integers; half of one and a share of the lengths leave room for rounding.
    room = 0.5 + 1e-9 * lengths
    return lengths * lowest - room, lengths * highest_cosine + room


class InRanges:
    """The highest scores found so far in each range of scores that the anchors of a block ask for."""

    def __init__(self, block: dict[str, bytes], k: int, same_label: bool):
        self.k, self.same_label = k, same_label
        self.rows = np.frombuffer(block["query_row"], np.int64)
        self.anchors = Rows(block, "query_")
        self.lows = np.frombuffer(block["query_low"], np.int64).reshape(len(self.anchors.ids), -1).copy()
        self.highs = np.frombuffer(block["query_high"], np.int64).reshape(self.lows.shape)
        self.best = [np.zeros(0, np.int64)] * 3

    def add(self, block: dict[str, bytes]) -> None:
        rows = Rows(block)
        least, most = score_bounds(self.anchors, rows)
        wanted = (self.anchors.labels[:, None] == rows.labels) == self.same_label
        wanted &= self.anchors.ids[:, None] != rows.ids
        overlaps = np.zeros(wanted.shape, bool)
        for low, high in zip(self.lows.T, self.highs.T, strict=True):
            overlaps |= (most >= low[:, None]) & (least <= high[:, None])
        wanted &= overlaps
        asking, met = np.flatnonzero(wanted.any(axis=1)), np.flatnonzero(wanted.any(axis=0))
        scores = products(self.anchors.values[asking], rows.values[met])
        wanted = wanted[np.ix_(asking, met)]
        ranges = self.lows.shape[1]
        found = [[c] for c in self.best]
        for i in range(ranges):
            inside = wanted & (scores >= self.lows[asking, i, None]) & (scores <= self.highs[asking, i, None])
            anchor, row = np.nonzero(inside)
            for part, new in zip(found, (asking[anchor] * ranges + i, rows.ids[met[row]], scores[anchor, row]), strict=True):
                part.append(new)
        columns = [np.concatenate(c) for c in found]
        at = highest(*columns, self.k)
        self.best = [c[at] for c in columns]
        counts = np.bincount(self.best[0], minlength=self.lows.size)
        full = np.flatnonzero(counts == self.k)
        self.lows.reshape(-1)[full] = self.best[2][np.cumsum(counts)[full] - 1]

    def found(self) -> list[np.ndarray]:
        place, ids, scores = self.best
        anchor, part = np.divmod(place, self.lows.shape[1])
        return [self.rows[anchor], part, self.anchors.ids[anchor], ids, scores]


def best_in_ranges(anchors: DataFrame, partitions: int, rows: DataFrame, k: int, same_label: bool) -> DataFrame:
    """For each ``row`` of ``anchors`` and ``part`` (the place of a range), the first ``k`` rows with their ``rank``.

    The anchors are put into few ``partitions``, as each of them meets each partition of rows in a task of its own.
    """
    found = search_blocks(
        materialize(in_blocks(anchors.repartition(partitions), QUERY_BLOCK_ROWS)),
        rows,
        lambda block: InRanges(block, k, same_label),
        "row long, part int, anchor_id long, id long, score long",
    )
    best = found.groupBy("row", "part", "anchor_id", "id").agg(F.max("score").alias("score"))
    rank = F.row_number().over(Window.partitionBy("row", "part").orderBy(F.desc("score"), "id"))
    return best.withColumn("rank", rank).where(F.col("rank") <= k)


def percent_of(score: Column, percent: int) -> Column:
    """The whole number at or below ``percent`` hundredths of an integer score."""
    part = score * F.lit(percent)
    return ((part - F.pmod(part, F.lit(100).cast("long"))) / 100).cast("long")


def hard_negatives(
    rows: DataFrame,
    anchors: DataFrame,
    positives: int = 5,
    negatives: int = 10,
    percent: tuple[int, int] = (30, 90),
    scale: int = 256,
    id_column: str = "vec_id",
    vector: str = "embedding",
    label: str = "label",
) -> DataFrame:
    """For each anchor and positive, the highest scored rows of other labels within a range below the positive.

    A score is the inner product of vectors whose components are multiplied by
    ``scale`` and rounded down. An anchor's positives are the ``positives``
    highest scored rows of its own label; a negative's score is between
    ``percent`` of the positive's. Ties go to smaller ids. Returns
    ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``,
    ``positive_score`` and ``negative_score``.

    Rows without an id or label (a whole number) take no part, nor do vectors
    that are null, of an unusual length or hold a null or non-finite component.
    Rows with the anchor's own id are left out; of rows that share an id and a
    role, the best counts. Each copy of a repeated anchor gets its own rows. An
    empty table gives no rows. Other columns are ignored.
    """
    spark = rows.sparkSession
    dimension, count = common_dimension(rows, vector), rows.count()
    if not dimension:
        columns = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
        return spark.createDataFrame([], columns)

    def labelled(df: DataFrame) -> DataFrame:
        known = df.where(F.col(label).isNotNull())
        return integer_vectors(known, dimension, scale, id_column, vector, F.col(label).cast("long").alias("label"))

    chance = F.pmod(F.xxhash64(id_column), F.lit(1 << 30)) / float(1 << 30)
    sample = labelled(rows.where(chance < 1.2 * SAMPLE_ROWS / max(count, 1))).limit(SAMPLE_ROWS).toArrow()
    directions = spark.sparkContext.broadcast(reference_directions(matrix(sample["values"]).reshape(-1, dimension)))

    def with_angles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            angles = angles_to(matrix(batch["values"]).reshape(-1, dimension), directions.value)
            lists = pa.FixedSizeListArray.from_arrays(pa.array(angles.reshape(-1)), angles.shape[1]).cast(pa.list_(pa.float64()))
            columns = [*batch.columns, lists, pa.array(angles.argmin(axis=1).astype(np.int32))]
            yield pa.RecordBatch.from_arrays(columns, names=[*batch.schema.names, "angles", "nearest"])

    columns = "id long, values array<int>, label long, angles array<double>, nearest int"
    measured = labelled(rows).mapInArrow(with_angles, columns)
    order = [F.col("nearest"), F.col("values"), F.col("label"), F.col("id")]
    together = measured.repartitionByRange(partitions_for(count, BLOCK_ROWS), *order).sortWithinPartitions(*order)
    # One copy more than wanted, as an anchor's own row is left out.
    copies = max(positives, negatives) + 1
    stored = materialize(in_blocks(together.drop("nearest"), BLOCK_ROWS, copies))
    partitions = partitions_for(anchors.count(), QUERY_BLOCK_ROWS)
    asked = materialize(labelled(anchors).mapInArrow(with_angles, columns).drop("nearest").withColumn("row", F.monotonically_increasing_id()))
    anywhere = [F.array(F.lit(bound).cast("long")).alias(name) for name, bound in ALL_SCORES.items()]
    best = best_in_ranges(asked.select("*", *anywhere), partitions, stored, positives, same_label=True)
    positive = materialize(best.select("row", F.col("rank").alias("place"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score")))
    scores = F.array_sort(F.collect_list(F.struct("place", "positive_score")))["positive_score"]
    ranges = asked.join(positive.groupBy("row").agg(scores.alias("scores")), "row")
    # Anchors with fewer positives get ranges without any score in them, so that all have as many.
    none = {"low": 1, "high": 0}
    bounds = {"low": lambda s: -percent_of(-s, percent[0]), "high": lambda s: percent_of(s, percent[1])}
    padded = [
        F.concat(F.transform("scores", bound), F.array_repeat(F.lit(none[name]).cast("long"), F.lit(positives) - F.size("scores"))).alias(name)
        for name, bound in bounds.items()
    ]
    found = best_in_ranges(ranges.select(*asked.columns, *padded), partitions, stored, negatives, same_label=False)
    found = found.withColumn("place", F.col("part") + 1).join(positive, ["row", "place"])
    return found.select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
