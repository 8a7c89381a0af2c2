"""Reading embedding columns into numpy matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def common_dimension(df: DataFrame, vector: str) -> int:
    """The most frequent length of the vectors, the larger one in a tie; 0 when there are none."""
    sizes = df.where(F.size(vector) > 0).groupBy(F.size(vector).alias("d")).count()
    most = sizes.agg(F.max(F.struct("count", "d")).alias("most")).first()["most"]
    return most["d"] if most else 0


def usable_vectors(column: pa.Array, dimension: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions and values (double) of the vectors of ``dimension`` finite components, not all zero."""
    fits = pc.equal(pc.fill_null(pc.list_value_length(column), -1), dimension)
    flat = column.filter(fits).flatten().cast(pa.float64()).to_numpy(zero_copy_only=False)
    values = flat.reshape(-1, dimension)
    usable = np.isfinite(values).all(axis=1) & values.any(axis=1)
    return np.flatnonzero(fits.to_numpy(zero_copy_only=False))[usable], values[usable]
