"""Mergeable metrics state, folded batch by batch and finished into the metrics document.

Each batch of clean events is reduced to a small
state table keyed by ``source``:

* per grouping (total, brand, category, hour, month, band): count, exact
  decimal sum, mean, sum of squared deviations (M2), min and max;
* per id kind (users, products): roaring-style bitmaps of the ids, one per
  bitmap bucket, so exact distinct counts merge by bitwise OR.

The state is stored as Parquet partitioned by ``source`` and ``batch`` with
dynamic partition overwrite, so folding a batch again replaces its own earlier
contribution and a replay changes nothing, while another batch of the same
source adds to it.  Finishing merges all sources with
order-independent rules (sums, min/max, Chan's formula for M2, bitmap OR), so
the result does not depend on batch order or on how rows were grouped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopflow.functions.columns import money_sum
from shopflow.operators.metrics import GROUP_COLUMNS, grouping_id_of, metrics_document_from_groups
from shopflow.session import materialize

_KEYS = ("brand", "category_top", "hour", "year", "month", "price_bucket")
_SETS = {
    "total": (),
    "brand": ("brand",),
    "category_top": ("category_top",),
    "hour": ("hour",),
    "month": ("year", "month"),
    "price_bucket": ("price_bucket",),
}

STATE_DDL = (
    "kind string, brand string, category_top string, hour int, year int, month int, price_bucket string, "
    "n bigint, s decimal(38,6), mean double, m2 double, lo double, hi double, "
    "bucket bigint, bitmap binary, source string, batch string"
)


STATE_COLUMNS = (
    "kind", "brand", "category_top", "hour", "year", "month", "price_bucket",
    "n", "s", "mean", "m2", "lo", "hi", "bucket", "bitmap", "source",
)


def _state_gid(name: str) -> int:
    cols = ("source",) + _KEYS
    members = {"source", *_SETS[name]}
    n = len(cols)
    return sum(1 << (n - 1 - i) for i, c in enumerate(cols) if c not in members)


def batch_state(clean: DataFrame) -> DataFrame:
    """The mergeable state of a batch of clean events, one part per ``source``."""
    cols = ["source", *_KEYS]
    sets = [[F.col("source")] + [F.col(c) for c in _SETS[g]] for g in _SETS]
    grouped = clean.groupingSets(sets, *[F.col(c) for c in cols]).agg(
        F.grouping_id().alias("gid"),
        F.count(F.lit(1)).alias("n"),
        money_sum("price").alias("s"),
        F.avg("price").alias("mean"),
        (F.var_pop("price") * F.count(F.lit(1))).alias("m2"),
        F.min("price").alias("lo"),
        F.max("price").alias("hi"),
    )
    kind = F.lit(None).cast("string")
    for g in _SETS:
        kind = F.when(F.col("gid") == F.lit(_state_gid(g)), F.lit(g)).otherwise(kind)
    groups = grouped.select(
        kind.alias("kind"), *_KEYS, "n", F.col("s").cast("decimal(38,6)").alias("s"), "mean", "m2", "lo", "hi", "source"
    )

    def bitmaps(col: str, name: str) -> DataFrame:
        return (
            clean.select(
                "source",
                F.bitmap_bucket_number(F.col(col)).alias("bucket"),
                F.bitmap_bit_position(F.col(col)).alias("pos"),
            )
            .groupBy("source", "bucket")
            .agg(F.bitmap_construct_agg("pos").alias("bitmap"))
            .withColumn("kind", F.lit(name))
        )

    ids = bitmaps("user_id", "users").unionByName(bitmaps("product_id", "products"))
    return groups.unionByName(ids, allowMissingColumns=True).select(*STATE_COLUMNS)


def fold_batch(clean_batch: DataFrame, state_path: str, batch: str = "0") -> None:
    """Fold a batch into the stored state in one job, however many sources it holds.

    Only a replay, with the same ``batch`` name and source, replaces what is
    stored; another batch of the same source adds to it.
    """
    (
        batch_state(clean_batch)
        .withColumn("batch", F.lit(batch))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("source", "batch")
        .parquet(state_path)
    )


def read_state(spark: SparkSession, state_path: str) -> DataFrame:
    return spark.read.schema(STATE_DDL).parquet(state_path)


def merged_groups(state: DataFrame) -> DataFrame:
    """Merge the per-source group state into the shape of ``metric_groups`` (without id groups)."""
    g = state.where(F.col("kind").isin(list(_SETS)))
    part = Window.partitionBy("kind", *_KEYS)
    # Chan et al.: M2 of a union = sum of parts' M2 + n_i * (mean_i - mean)^2.
    total_n = F.sum("n").over(part)
    grand_mean = F.sum(F.col("n") * F.col("mean")).over(part) / total_n
    spread = F.col("m2") + F.col("n") * (F.col("mean") - F.col("grand")) * (F.col("mean") - F.col("grand"))
    merged = (
        g.withColumn("grand", grand_mean)
        .withColumn("spread", spread)
        .groupBy("kind", *_KEYS)
        .agg(
            F.sum("n").alias("n"),
            F.sum("s").alias("s"),
            F.sum("spread").alias("m2"),
            F.min("lo").alias("lo"),
            F.max("hi").alias("hi"),
        )
    )
    gid = F.lit(None).cast("int")
    for name in _SETS:
        gid = F.when(F.col("kind") == F.lit(name), F.lit(grouping_id_of(name))).otherwise(gid)
    return merged.select(
        gid.alias("gid"),
        *[F.col(c) if c in _KEYS else F.lit(None).cast("bigint").alias(c) for c in GROUP_COLUMNS],
        "n",
        "s",
        F.sqrt(F.greatest(F.col("m2"), F.lit(0.0)) / F.col("n")).alias("sd"),
        "lo",
        "hi",
    )


def merged_distinct(state: DataFrame) -> DataFrame:
    """Exact distinct users and products: OR the bitmaps of every source per bucket, then count bits."""
    ids = state.where(F.col("kind").isin("users", "products"))
    per_bucket = ids.groupBy("kind", "bucket").agg(F.bitmap_count(F.bitmap_or_agg("bitmap")).alias("c"))
    return per_bucket.agg(
        F.coalesce(F.sum(F.when(F.col("kind") == "users", F.col("c"))), F.lit(0)).cast("bigint").alias("unique_users"),
        F.coalesce(F.sum(F.when(F.col("kind") == "products", F.col("c"))), F.lit(0)).cast("bigint").alias("unique_products"),
    )


def finish_state(spark: SparkSession, state_path: str) -> DataFrame:
    """The metrics document of every batch folded so far."""
    state = read_state(spark, state_path)
    groups = materialize(merged_groups(state))
    return metrics_document_from_groups(groups, distinct=merged_distinct(state))

