"""How shoppers move between behavioural segments from one export to the next."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopflow.operators import segments as S
from shopflow.operators import vectors as V
from shopflow.plans.event_reports import user_features_by_source
from shopflow.schema import MODEL_FEATURES, N_SEGMENTS, NAMED_EXPORTS, SEED
from shopflow.session import materialize, scratch_path


def moves_between_segments(by_source: DataFrame, root: str, k: int = N_SEGMENTS, seed: int = SEED) -> DataFrame:
    """``user_id, source, segment, previous_segment`` of profiles with one row per user and export.

    All rows are segmented at once, so a segment means the same in every export.
    ``previous_segment`` is that of the user's row in the nearest earlier export
    that has one; the named monthly exports come first, then others by name.

    Written below ``root``, replacing the last run's: ``moves``, the number of
    users by source, previous segment and segment, and ``segment_means``, the
    mean features of each segment's rows, which tell what the numbers stand for.
    """
    # The vectors' functions know rows by ``user_id``; here a row is a user in one export.
    rows = materialize(
        by_source.select(F.col("user_id").alias("user"), "source", *[F.col(c).cast("double").alias(c) for c in MODEL_FEATURES])
        .withColumn("user_id", F.monotonically_increasing_id())
    )
    labels = S.kmeans_segments(V.feature_vectors(V.standardize(rows)), k=k, seed=seed)
    placed = rows.join(labels, "user_id").drop("user_id").withColumnRenamed("user", "user_id")
    month = F.array_position(F.array(*[F.lit(n) for n in NAMED_EXPORTS]), F.col("source"))
    in_order = Window.partitionBy("user_id").orderBy(month == 0, month, "source")
    placed = materialize(placed.withColumn("previous_segment", F.lag("segment").over(in_order)))
    counts = placed.groupBy("source", "previous_segment", "segment").agg(F.count("*").alias("users"))
    means = placed.groupBy("segment").agg(F.count("*").alias("rows"), *[F.avg(c).alias(c) for c in MODEL_FEATURES])
    counts.write.mode("overwrite").parquet(f"{root}/moves")
    means.write.mode("overwrite").parquet(f"{root}/segment_means")
    return placed.select("user_id", "source", "segment", "previous_segment")


def segment_moves(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Every user's segment in every monthly export, beside the one they come from."""
    return moves_between_segments(user_features_by_source(spark, data_dir), out_root or scratch_path(spark, "segment-moves"))
