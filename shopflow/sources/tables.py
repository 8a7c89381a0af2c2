"""Reading the event, raw-line and profile tables from a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopflow.schema import RAW_EVENT_SCHEMA, USER_FEATURE_COLUMNS


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A Parquet table ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(data_dir, name))


def read_shop_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed raw events (``shop_events``), columns in their declared order."""
    return read_table(spark, data_dir, "shop_events").select(*RAW_EVENT_SCHEMA.fieldNames())


def read_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Saved user profiles (``profile_snapshots``), one row per user."""
    return read_table(spark, data_dir, "profile_snapshots").select(*USER_FEATURE_COLUMNS)


def read_raw_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of exported CSV files (``raw_lines``)."""
    return read_table(spark, data_dir, "raw_lines")
