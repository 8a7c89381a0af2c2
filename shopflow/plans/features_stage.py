"""Stage 2: clean events to the user feature table.

``method="by_source"`` (the default, so profiles stay comparable with
those already saved) computes the features per user and source file and
merges them with fixed rules; ``method="exact"`` computes them once over all of a user's events.
Only the columns the features need are read from the clean table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopflow.operators.features import merge_user_features, user_features, user_features_by_source
from shopflow.sources.parquet_store import (
    FEATURE_INPUT_COLUMNS,
    read_clean_events,
    read_user_features,
    write_user_features,
)


def compute_user_features(clean: DataFrame, method: str = "by_source") -> DataFrame:
    """The profile table from clean events read from the columnar clean table.

    Uses the two-aggregation plan (``narrow=True``): on Parquet the two scans
    read disjoint columns, and the per-dimension shuffle carries only counts.
    """
    if method == "exact":
        return user_features(clean, narrow=True)
    if method == "by_source":
        return merge_user_features(user_features_by_source(clean, narrow=True))
    raise ValueError(f"unknown method {method!r}")


def build_user_features(spark: SparkSession, clean_path: str, out_path: str, method: str = "by_source") -> DataFrame:
    """Read the clean table (projected), compute the profile table, write it and read it back.

    A clean table without events is an error, and the profiles written before stay.
    """
    clean = read_clean_events(spark, clean_path, columns=FEATURE_INPUT_COLUMNS)
    if clean.isEmpty():
        raise ValueError(f"no clean events in {clean_path}")
    write_user_features(compute_user_features(clean, method), out_path)
    return read_user_features(spark, out_path)
