"""Clean events and user features as Parquet tables.

Clean events are partitioned by ``source`` (one folder per monthly export).
Writes use dynamic partition overwrite: writing some sources replaces exactly
those sources' folders and leaves the others as they are, so re-ingesting a
month never duplicates rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from shopflow.schema import CLEAN_COLUMNS, CLEAN_EVENT_SCHEMA, USER_FEATURE_SCHEMA

# Columns stage 2 needs from the clean table (column pruning reaches the Parquet scan).
FEATURE_INPUT_COLUMNS = ("user_id", "brand", "price", "year", "month", "hour", "dow", "category_top", "price_bucket", "source")


def write_clean_events(clean: DataFrame, path: str, batch: str | None = None) -> None:
    """Write clean events below ``path``, one sub-folder per source, replacing only those sources.

    With ``batch``, a source keeps one folder per batch, and only the folder of
    the same batch is replaced.

    No shuffle precedes the write: each task writes the sources present in
    its own split, so a source holding a large share of the rows is still
    written by many tasks.  A source with no rows gets no folder.
    """
    events = clean.select(*CLEAN_COLUMNS)
    keys = ["source"]
    if batch is not None:
        events = events.withColumn("batch", F.lit(batch))
        keys.append("batch")
    events.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*keys).parquet(path)


def source_folder(spark: SparkSession, path: str, source: str) -> str:
    """The folder of one source in a table partitioned by ``source``."""
    escape = spark._jvm.org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils.escapePathName
    return f"{path}/source={escape(source)}"


def empty_sources(
    spark: SparkSession, path: str, sources: Sequence[str], schema: StructType = CLEAN_EVENT_SCHEMA
) -> None:
    """Replace the folders of sources that have no rows (any more) by empty ones."""
    columns = [f for f in schema if f.name != "source"]
    nothing = spark.createDataFrame([], StructType(columns))
    for source in sources:
        nothing.write.mode("overwrite").parquet(source_folder(spark, path, source))


def read_clean_events(
    spark: SparkSession,
    path: str,
    columns: Sequence[str] = CLEAN_COLUMNS,
    sources: Sequence[str] | None = None,
) -> DataFrame:
    """Read clean events back with their declared types; ``sources`` prunes partitions."""
    df = spark.read.schema(CLEAN_EVENT_SCHEMA).parquet(path)
    if sources is not None:
        df = df.where(F.col("source").isin(list(sources)))
    return df.select(*columns)


def read_clean_batch(spark: SparkSession, path: str, batch: str) -> DataFrame:
    """Read back the clean events that were written as ``batch``, of whatever sources."""
    schema = StructType([*CLEAN_EVENT_SCHEMA, StructField("batch", StringType())])
    return spark.read.schema(schema).parquet(path).where(F.col("batch") == batch).select(*CLEAN_COLUMNS)


def write_user_features(features: DataFrame, path: str) -> None:
    """Write the user feature table (one row per user)."""
    features.select(*USER_FEATURE_SCHEMA.fieldNames()).write.mode("overwrite").parquet(path)


def read_user_features(spark: SparkSession, path: str) -> DataFrame:
    """Read the user feature table with its declared types."""
    return spark.read.schema(USER_FEATURE_SCHEMA).parquet(path)
