"""Integer vectors, kept in blocks, and searches of query blocks over row blocks.

A block holds the columns of up to a few thousand rows as the bytes of numpy
arrays. A search meets every block of queries with every block of rows that may
matter to it, keeps what it has found so far for one block of queries, and
returns that at the end.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType, _parse_datatype_string

from shopflow.functions.arrays import first_copies

BLOCK_ROWS = 2048
QUERY_BLOCK_ROWS = 512
#: Blocks of one partition; one task compares one partition of queries with one of rows.
PARTITION_BLOCKS = 8
#: Larger tables get more blocks in a partition, as the tasks are the product of both sides' partitions.
MAX_PARTITIONS = 256

#: Scaled components must be smaller, so that products and squared distances fit 64 bits.
COMPONENT_LIMIT = 1 << 24

#: Products of smaller lengths are exact in double precision, whatever the order of addition.
EXACT_PRODUCT = float(1 << 52)


def integer_vectors(df: DataFrame, dimension: int, scale: int, id_column: str, vector: str, *others: Column) -> DataFrame:
    """``id``, ``values`` and ``others``: every component of the vectors times ``scale``, rounded down.

    Rows without an id are left out, and so are vectors that are null, do not
    have ``dimension`` components, or hold a null or non-finite one. A scaled
    component of ``COMPONENT_LIMIT`` or more is an error, as results would not be exact.
    """
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < F.lit(float("inf"))))
    usable = df.where(F.col(id_column).isNotNull() & (F.size(vector) == dimension) & finite)

    def scaled(x: Column) -> Column:
        value = F.floor(x.cast("double") * F.lit(float(scale)))
        too_large = F.raise_error(F.lit("a vector component is too large for exact results")).cast("int")
        return F.when(F.abs(value) < COMPONENT_LIMIT, value.cast("int")).otherwise(too_large)

    values = F.transform(vector, scaled)
    return usable.select(F.col(id_column).cast("long").alias("id"), values.alias("values"), *others)


def matrix(column: pa.Array) -> np.ndarray:
    """A column of numbers, or of lists of one length, as an array with one row for each of its rows."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if not pa.types.is_list(column.type):
        return column.to_numpy(zero_copy_only=False)
    numbers = column.flatten().to_numpy(zero_copy_only=False)
    return numbers.reshape(len(column), len(numbers) // max(1, len(column)))


def in_blocks(
    df: DataFrame, size: int, copies: int | None = None, summaries: dict[str, tuple[str, Callable]] | None = None
) -> DataFrame:
    """``df`` (``id``, ``values`` and other numbers) as blocks of up to ``size`` rows, numbered by ``block``.

    With ``copies``, of rows that differ only in their ids, those with the
    smallest ids are sure to stay, so many in each partition; such rows must
    follow one another, sorted by id.
    ``summaries`` adds numbers that describe a block: the column to sum up, and how.
    """
    summaries = summaries or {}
    names = df.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = [matrix(c) for c in batch.columns]
            if copies is not None:
                at = first_copies(columns[names.index("id")], [c for c, n in zip(columns, names) if n != "id"], copies)
                columns = [c[at] for c in columns]
            for start in range(0, len(columns[0]), size):
                parts = dict(zip(names, (c[start : start + size] for c in columns), strict=True))
                made = [pa.array([p.tobytes()], pa.binary()) for p in parts.values()]
                made += [pa.array([float(how(parts[of]))]) for of, how in summaries.values()]
                yield pa.RecordBatch.from_arrays(made, names=[*names, *summaries])

    blocks = df.mapInArrow(run, ", ".join([*[f"{c} binary" for c in names], *[f"{c} double" for c in summaries]]))
    return blocks.withColumn("block", F.monotonically_increasing_id())


def partitions_for(rows: int, size: int) -> int:
    return min(MAX_PARTITIONS, max(1, -(-rows // (size * PARTITION_BLOCKS))))


def products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Exact inner products of the rows of two integer matrices."""
    a, b = left.astype(np.float64), right.astype(np.float64)
    longest = np.linalg.norm(a, axis=1).max(initial=0.0) * np.linalg.norm(b, axis=1).max(initial=0.0)
    if longest < EXACT_PRODUCT:
        return (a @ b.T).astype(np.int64)
    return left.astype(np.int64) @ right.astype(np.int64).T


class Search(Protocol):
    """What one block of queries has found so far."""

    def add(self, rows: dict[str, bytes]) -> None: ...

    def found(self) -> list[np.ndarray]: ...


def search_blocks(
    queries: DataFrame, rows: DataFrame, begin: Callable[[dict[str, bytes]], Search], columns: str, when: Column | None = None
) -> DataFrame:
    """The ``columns`` that each block of queries finds in all blocks of rows for which ``when`` holds.

    ``when`` names the columns of ``queries`` with ``query_`` before them. One
    task meets one partition of either side and returns what it found there.
    """
    schema: StructType = _parse_datatype_string(columns)
    types = to_arrow_schema(schema)
    asked = queries.select(*[F.col(c).alias(f"query_{c}") for c in queries.columns]).hint("shuffle_replicate_nl")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search, block = None, None
        for batch in batches:
            for pair in batch.to_pylist():
                if pair["query_block"] != block:
                    if search is not None:
                        yield as_batch(search.found())
                    search, block = begin(pair), pair["query_block"]
                search.add(pair)
        if search is not None:
            yield as_batch(search.found())

    def as_batch(found: list[np.ndarray]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(found, types, strict=True)], schema=types)

    return asked.join(rows, F.lit(True) if when is None else when).mapInArrow(run, schema)
