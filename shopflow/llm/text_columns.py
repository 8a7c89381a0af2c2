"""Adding columns computed by Python from a text column, in Arrow batches of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType, _parse_datatype_string

#: Characters of text turned into Python strings at a time.
SLICE_BYTES = 8 << 20

#: Takes texts (None for null) and returns one list or array per new column.
TextFunction = Callable[[list], Sequence]


def slices(batch: pa.RecordBatch, column: str) -> Iterator[pa.RecordBatch]:
    """Parts of ``batch`` whose ``column`` holds about ``SLICE_BYTES`` at most (one row at least)."""
    sizes = batch.column(column).nbytes / max(1, batch.num_rows)
    step = max(1, int(SLICE_BYTES / max(1.0, sizes)))
    for start in range(0, batch.num_rows, step):
        yield batch.slice(start, step)


def with_text_columns(
    df: DataFrame,
    text: str,
    new_columns: str,
    start: Callable[[], TextFunction],
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """``df`` with ``new_columns`` (DDL) computed from the string column ``text``.

    ``start`` runs once per task and returns the function applied to each list
    of texts. A column of ``df`` that has the name of a new one is replaced.
    ``keep`` names the columns of ``df`` to return beside the new ones (all by
    default), so that long texts need not travel back from Python.
    """
    added = _parse_datatype_string(new_columns)
    names = {f.name for f in added}
    kept = [c for c in (df.columns if keep is None else keep) if c not in names]
    source = df.select(*[df[f"`{c}`"] for c in kept], df[f"`{text}`"].cast("string").alias("__text"))
    schema = StructType([source.schema[c] for c in kept] + added.fields)
    arrow = to_arrow_schema(added)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        function = start()
        for batch in batches:
            for part in slices(batch, "__text"):
                made = function(part.column("__text").to_pylist())
                columns = [part.column(c) for c in kept]
                columns += [pa.array(x, f.type) for x, f in zip(made, arrow, strict=True)]
                yield pa.RecordBatch.from_arrays(columns, names=[*kept, *arrow.names])

    return source.mapInArrow(run, schema)
