"""Short codes for vectors: every part of a vector becomes the number of its nearest codebook entry.

The codebooks are refined in rounds, as in k-means, all in integers. Each part's
distances to a few fixed pivots are computed once and kept. In every round, the
pivots' distances to the current entries give lower bounds for the distance of
every part to every entry: ``|d(part, pivot) - d(pivot, entry)|``. The entry
with the lowest bound is measured first, then only those whose bound does not
rule them out.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.llm.vector_blocks import integer_vectors, matrix
from shopflow.llm.vectors import common_dimension
from shopflow.session import materialize, scratch_path

PIVOTS = 4
#: Rows whose bounds are held in memory together.
TILE_ROWS = 4096


def part_slices(dimension: int, parts: int) -> list[slice]:
    """Consecutive parts of equal length; if it does not divide evenly, the first ones are longer by one."""
    ends = np.cumsum([len(p) for p in np.array_split(np.arange(dimension), parts)])
    return [slice(s, e) for s, e in zip([0, *ends[:-1]], ends, strict=True)]


def distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Euclidean distances between the rows of two matrices."""
    return np.sqrt(((left[:, None].astype(np.float64) - right[None]) ** 2).sum(axis=2))


def spread_pivots(entries: np.ndarray) -> np.ndarray:
    """Up to ``PIVOTS`` of the entries that lie far apart."""
    chosen = entries[:1]
    while len(chosen) < min(PIVOTS, len(entries)):
        chosen = np.vstack([chosen, entries[distances(entries, chosen).min(axis=1).argmax()]])
    return chosen


def nearest_entries(parts: np.ndarray, to_pivots: np.ndarray, entries: np.ndarray, pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of each part, the first of equally near ones, and its squared distance."""
    bounds = np.zeros((len(parts), len(entries)), np.float32)
    for known, fixed in zip(to_pivots.T, distances(pivots, entries).astype(np.float32), strict=True):
        np.maximum(bounds, np.abs(known[:, None] - fixed), out=bounds)

    def measured(part: np.ndarray, entry: np.ndarray) -> np.ndarray:
        return ((parts[part].astype(np.int64) - entries[entry]) ** 2).sum(axis=1)

    every = np.arange(len(parts))
    first = measured(every, bounds.argmin(axis=1))
    # Bounds are kept in single precision; the margin covers their rounding.
    reach = np.sqrt(first) * (1 + 1e-6) + 1e-6 * (1 + to_pivots.max(axis=1, initial=0.0))
    part, entry = np.nonzero(bounds <= reach[:, None].astype(np.float32))
    # Squared distance and entry in one number, whose minimum is the nearest, first entry.
    ranked = measured(part, entry) * len(entries) + entry
    best = np.minimum.reduceat(ranked, np.searchsorted(part, every)) if len(parts) else ranked
    return best % len(entries), best // len(entries)


@dataclass(frozen=True)
class Codebooks:
    """The entries of every part position, and the pivots that distances are kept to."""

    slices: list[slice]
    entries: list[np.ndarray]
    pivots: list[np.ndarray]

    def to_pivots(self, values: np.ndarray) -> np.ndarray:
        parts = zip(self.slices, self.pivots, strict=True)
        return np.hstack([distances(values[:, part], pivots) for part, pivots in parts]).astype(np.float32)

    def codes(self, values: np.ndarray, known: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The entry of every part of every vector, and its squared distance."""
        codes, errors = np.zeros((2, len(values), len(self.slices)), np.int64)
        width = len(self.pivots[0])
        for start in range(0, len(values), TILE_ROWS):
            tile = slice(start, start + TILE_ROWS)
            for i, (part, entries, pivots) in enumerate(zip(self.slices, self.entries, self.pivots, strict=True)):
                to_pivots = known[tile, i * width : (i + 1) * width]
                codes[tile, i], errors[tile, i] = nearest_entries(values[tile, part], to_pivots, entries, pivots)
        return codes, errors

    def digest(self) -> str:
        """SHA-256 of all components in decimal, by part, entry and position, joined by commas."""
        return hashlib.sha256(",".join(str(x) for e in self.entries for x in e.reshape(-1).tolist()).encode()).hexdigest()


def _refined(vectors: DataFrame, books: Codebooks) -> Codebooks:
    """``books`` with every entry replaced by the mean of its parts, rounded down; unused entries stay.

    Each task adds up its own parts, so only one row for every component of every entry is shuffled per task.
    """
    size = len(books.entries[0])
    starts = np.cumsum([0, *[size * (e.shape[1] + 1) for e in books.entries]])

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(starts[-1], np.int64)
        for batch in batches:
            values = matrix(batch["values"])
            codes, _ = books.codes(values, matrix(batch["known"]))
            for i, part in enumerate(books.slices):
                table = totals[starts[i] : starts[i + 1]].reshape(size, -1)
                np.add.at(table, codes[:, i], np.hstack([values[:, part], np.ones((len(values), 1), np.int64)]))
        at = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(totals[at])], names=["place", "total"])

    rows = vectors.select("values", "known").mapInArrow(sums, "place long, total long")
    found = rows.groupBy("place").agg(F.sum("total").alias("total")).toArrow()
    totals = np.zeros(starts[-1], np.int64)
    totals[matrix(found["place"])] = matrix(found["total"])
    entries = []
    for i, old in enumerate(books.entries):
        table = totals[starts[i] : starts[i + 1]].reshape(size, -1)
        counts = table[:, -1:]
        entries.append(np.where(counts > 0, table[:, :-1] // np.maximum(counts, 1), old))
    return Codebooks(books.slices, entries, books.pivots)


def compressed(
    df: DataFrame,
    scale: int = 256,
    parts: int = 16,
    entries: int = 64,
    rounds: int = 2,
    id_column: str = "vec_id",
    vector: str = "embedding",
    label: str = "label",
) -> DataFrame:
    """The code of every vector, and how far it is from what the code stands for.

    Components are multiplied by ``scale`` and rounded down. The codebooks start
    with the vectors of the ``entries`` smallest ids (or all, if fewer) and are
    refined ``rounds`` times. Returns ``vec_id`` (the name of ``id_column``),
    ``code`` (two hexadecimal digits for each part), ``error`` (squared
    distances added up over the parts), ``label_error`` (the sum of ``error``
    over all rows of the label; those without one count together) and
    ``codebooks_sha256``.

    Rows without an id are left out, and so are vectors that are null, of an
    unusual length or hold a null or non-finite component. Repeated rows are
    coded each time; an empty table gives no rows. Other columns are ignored.
    """
    spark = df.sparkSession
    dimension = common_dimension(df, vector)
    label_type = df.schema[label].dataType.simpleString()
    vectors = integer_vectors(df, dimension, scale, id_column, vector, F.col(label).alias("label"))
    start = vectors.select("id", "values").orderBy("id", "values").limit(entries).toArrow()
    first = matrix(start["values"]).reshape(start.num_rows, dimension).astype(np.int64)
    slices = part_slices(dimension, parts)
    books = Codebooks(slices, [first[:, s] for s in slices], [spread_pivots(first[:, s]) for s in slices])

    def with_distances(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            known = books.to_pivots(matrix(batch["values"]))
            lists = pa.FixedSizeListArray.from_arrays(pa.array(known.reshape(-1)), known.shape[1]).cast(pa.list_(pa.float32()))
            yield pa.RecordBatch.from_arrays([*batch.columns, lists], names=[*batch.schema.names, "known"])

    columns = f"id long, values array<int>, label {label_type}"
    if not start.num_rows:
        return spark.createDataFrame([], f"`{id_column}` long, code string, error long, label_error long, codebooks_sha256 string")
    measured = materialize(vectors.mapInArrow(with_distances, f"{columns}, known array<float>"))
    for _ in range(rounds):
        books = _refined(measured, books)

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes, errors = books.codes(matrix(batch["values"]), matrix(batch["known"]))
            text = pa.array([row.tobytes().hex() for row in codes.astype(np.uint8)])
            yield pa.RecordBatch.from_arrays(
                [batch["id"], batch["label"], text, pa.array(errors.sum(axis=1))], names=["id", "label", "code", "error"]
            )

    rows = materialize(measured.mapInArrow(coded, f"id long, label {label_type}, code string, error long"))
    # Written first, so that Spark knows their size and sends them to every task only if they are few.
    path = scratch_path(spark, "label-errors")
    rows.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error")).write.parquet(path)
    totals = spark.read.parquet(path)
    joined = rows.join(totals, F.col("label").eqNullSafe(F.col("of_label")))
    return joined.select(F.col("id").alias(id_column), "code", "error", "label_error", F.lit(books.digest()).alias("codebooks_sha256"))
