"""Report tables behind the dashboard charts: per-segment profiles and distributions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.functions.columns import round_half_up, segment_label
from shopflow.schema import HISTOGRAM_BINS, MODEL_FEATURES, N_SEGMENTS
from shopflow.operators.quantiles import exact_quantiles
from shopflow.operators.vectors import model_features

# Numeric columns of the user profile, described by describe_features.
NUMERIC_PROFILE_COLUMNS = (
    "user_id",
    "frequency",
    "total_spend",
    "avg_price",
    "std_price",
    "min_price",
    "max_price",
    "last_month",
    "span_months",
    "entropy_cat",
    "brand_loyalty",
    "peak_hour",
    "weekend_ratio",
)


def segment_profile(stats: DataFrame, k: int = N_SEGMENTS, features: Sequence[str] = MODEL_FEATURES) -> DataFrame:
    """Radar data: one row per segment 0..k-1 with the mean z-score of each feature (0 when empty)."""
    spark = stats.sparkSession
    wide = stats.groupBy("segment").pivot("feature", list(features)).agg(F.first("mean"))
    domain = spark.range(k).select(F.col("id").cast("int").alias("segment"))
    return (
        F.broadcast(domain)
        .join(wide, "segment", "left")
        .select(
            "segment",
            segment_label("segment").alias("label"),
            *[F.coalesce(F.col(f), F.lit(0.0)).alias(f) for f in features],
        )
        .orderBy("segment")
    )


def _feature_values(profiles: DataFrame, labels: DataFrame, feature: str) -> DataFrame:
    vals = model_features(profiles, [feature]) if feature in MODEL_FEATURES else profiles.select(
        "user_id", F.when(~F.isnan(F.col(feature).cast("double")), F.col(feature).cast("double")).alias(feature)
    )
    return vals.join(labels.select("user_id", "segment"), "user_id").select(
        "segment", F.col(feature).alias("value")
    )


def segment_box_stats(profiles: DataFrame, labels: DataFrame, feature: str = "total_spend") -> DataFrame:
    """Box-plot data per segment: count, min, interpolated quartiles and max of one raw feature."""
    vals = _feature_values(profiles, labels, feature).where(F.col("value").isNotNull())
    q = exact_quantiles(vals, ["segment"], "value", [0.25, 0.5, 0.75])
    ends = vals.groupBy("segment").agg(F.min("value").alias("min"), F.max("value").alias("max"))
    return q.join(ends, "segment").select(
        "segment",
        "n",
        "min",
        F.col("q0").alias("q1"),
        F.col("q1").alias("median"),
        F.col("q2").alias("q3"),
        "max",
    )


def segment_histogram(
    profiles: DataFrame, labels: DataFrame, feature: str = "total_spend", bins: int = HISTOGRAM_BINS
) -> DataFrame:
    """Counts per segment in ``bins`` equal bins on [min, max] of the shown users (last bin closed)."""
    vals = _feature_values(profiles, labels, feature).where(F.col("value").isNotNull())
    r = vals.agg(F.min("value").alias("lo"), F.max("value").alias("hi")).first()
    spark = profiles.sparkSession
    if r["lo"] is None:
        return spark.createDataFrame([], "segment int, bin int, bin_lo double, bin_hi double, n bigint")
    lo, hi = float(r["lo"]), float(r["hi"])
    w = (hi - lo) / bins
    if lo == hi:
        b = F.lit(1)
    else:
        b = F.least(F.floor((F.col("value") - F.lit(lo)) / F.lit(w)).cast("int") + 1, F.lit(bins))
    return (
        vals.withColumn("bin", b.cast("int"))
        .groupBy("segment", "bin")
        .agg(F.count(F.lit(1)).alias("n"))
        .select(
            "segment",
            "bin",
            (F.lit(lo) + (F.col("bin") - 1) * F.lit(w)).alias("bin_lo"),
            (F.lit(lo) + F.col("bin") * F.lit(w)).alias("bin_hi"),
            "n",
        )
    )


def _long_feature_values(profiles: DataFrame, labels: DataFrame, features: Sequence[str]) -> DataFrame:
    labelled = model_features(profiles, features).join(labels.select("user_id", "segment"), "user_id")
    long = labelled.unpivot(["segment"], list(features), "feature", "value")
    return long.where(F.col("value").isNotNull())


def feature_box_stats(profiles: DataFrame, labels: DataFrame, features: Sequence[str] = MODEL_FEATURES) -> DataFrame:
    """``segment_box_stats`` of every model feature, with a ``feature`` column."""
    values = _long_feature_values(profiles, labels, features)
    keys = ["segment", "feature"]
    ends = values.groupBy(*keys).agg(F.min("value").alias("min"), F.max("value").alias("max"))
    quartiles = exact_quantiles(values, keys, "value", [0.25, 0.5, 0.75])
    return quartiles.join(ends, keys).select(
        *keys, "n", "min", F.col("q0").alias("q1"), F.col("q1").alias("median"), F.col("q2").alias("q3"), "max"
    )


def feature_histograms(
    profiles: DataFrame, labels: DataFrame, features: Sequence[str] = MODEL_FEATURES, bins: int = HISTOGRAM_BINS
) -> DataFrame:
    """``segment_histogram`` of every model feature, with a ``feature`` column."""
    values = _long_feature_values(profiles, labels, features)
    ends = values.groupBy("feature").agg(F.min("value").alias("lo"), F.max("value").alias("hi"))
    width = (F.col("hi") - F.col("lo")) / F.lit(bins)
    step = F.floor((F.col("value") - F.col("lo")) / F.col("w")).cast("int") + 1
    # The ends are one row per feature.
    placed = values.join(F.broadcast(ends.withColumn("w", width)), "feature").withColumn(
        "bin", F.when(F.col("w") == 0, F.lit(1)).otherwise(F.least(step, F.lit(bins)))
    )
    counted = placed.groupBy("segment", "feature", "bin", "lo", "w").agg(F.count(F.lit(1)).alias("n"))
    return counted.select(
        "segment",
        "feature",
        "bin",
        (F.col("lo") + (F.col("bin") - 1) * F.col("w")).alias("bin_lo"),
        (F.col("lo") + F.col("bin") * F.col("w")).alias("bin_hi"),
        "n",
    )


def segment_summary(
    profiles: DataFrame, labels: DataFrame, features: Sequence[str] = MODEL_FEATURES, places: int = 3
) -> DataFrame:
    """Per segment with members and raw feature: n, mean, sample std, min and max (3 places)."""
    vals = model_features(profiles, features).join(labels.select("user_id", "segment"), "user_id")
    long = vals.unpivot(["user_id", "segment"], list(features), "feature", "value")
    return long.groupBy("segment", "feature").agg(
        F.count("value").alias("n"),
        round_half_up(F.avg("value"), places).alias("mean"),
        round_half_up(F.stddev_samp("value"), places).alias("std"),
        round_half_up(F.min("value"), places).alias("min"),
        round_half_up(F.max("value"), places).alias("max"),
    )


def describe_features(profiles: DataFrame, columns: Sequence[str] = NUMERIC_PROFILE_COLUMNS) -> DataFrame:
    """Count, mean, sample std, min, interpolated quartiles and max of each numeric column."""
    vals = profiles.select(
        *[F.when(~F.isnan(F.col(c).cast("double")), F.col(c).cast("double")).alias(c) for c in columns]
    )
    every = vals.unpivot([], list(columns), "column", "value")
    long = every.where(F.col("value").isNotNull())
    moments = every.groupBy("column").agg(
        F.count("value").alias("count"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
    )
    q = exact_quantiles(long, ["column"], "value", [0.25, 0.5, 0.75])
    return moments.join(q.drop("n"), "column", "left").select(
        "column", "count", "mean", "std", "min",
        F.col("q0").alias("p25"), F.col("q1").alias("p50"), F.col("q2").alias("p75"), "max",
    )


def approx_feature_quantiles(
    profiles: DataFrame, features: Sequence[str] = MODEL_FEATURES, accuracy: int = 10000
) -> DataFrame:
    """Approximate quartiles of each model feature with bounded memory.

    ``percentile_approx`` keeps a mergeable sketch per feature whose rank error
    is at most ``1 / accuracy`` of the values, so the result stays within
    a stated error however large the user table grows.
    """
    long = model_features(profiles, features).unpivot(["user_id"], list(features), "feature", "value")
    q = F.percentile_approx("value", [0.25, 0.5, 0.75], accuracy)
    return long.groupBy("feature").agg(
        F.count("value").alias("n"),
        q.getItem(0).alias("q25"),
        q.getItem(1).alias("q50"),
        q.getItem(2).alias("q75"),
    )


def exact_feature_quantiles(profiles: DataFrame, features: Sequence[str] = MODEL_FEATURES) -> DataFrame:
    """Number of values and exact interpolated quartiles of each model feature; nulls and NaN are left out."""
    long = model_features(profiles, features).unpivot(["user_id"], list(features), "feature", "value")
    quartiles = exact_quantiles(long.where(F.col("value").isNotNull()), ["feature"], "value", [0.25, 0.5, 0.75])
    every = profiles.sparkSession.createDataFrame([(f,) for f in features], "feature string")
    return every.join(quartiles, "feature", "left").select(
        "feature",
        F.coalesce("n", F.lit(0)).cast("bigint").alias("n"),
        F.col("q0").alias("q25"),
        F.col("q1").alias("q50"),
        F.col("q2").alias("q75"),
    )
