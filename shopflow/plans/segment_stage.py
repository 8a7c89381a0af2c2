"""Stage 3: user features to segments, pairwise similarities and segment statistics.

Steps: medians over all users fill missing model features; a repeatable hash
sample of ``sample_size`` users is drawn; z-scores are fitted on the sample;
k-means splits the sample into ``k`` segments; cosine similarity is computed
for every ordered pair of sampled users; statistics per segment and feature
are computed on the z-scores.  All three tables are written as Parquet and
the user count, segment count and feature names are added to the metrics
document.  ``sample_size=None`` segments every user (the similarity table is
then only built when the user count is within ``max_similarity_users``).
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.operators import segments as S
from shopflow.operators import vectors as V
from shopflow.schema import MODEL_FEATURES, N_SEGMENTS, SAMPLE_SIZE, SEED
from shopflow.session import materialize
from shopflow.sources.metrics_store import upsert_metrics
from shopflow.sources.parquet_store import read_user_features


@dataclass
class SegmentLayout:
    root: str
    segments: str = field(init=False)
    similarity: str = field(init=False)
    segment_stats: str = field(init=False)

    def __post_init__(self) -> None:
        base = self.root.rstrip("/")
        self.segments = f"{base}/segments"
        self.similarity = f"{base}/similarity"
        self.segment_stats = f"{base}/segment_stats"


def segment_profiles(
    spark: SparkSession,
    profiles: DataFrame,
    out_root: str,
    metrics_path: str | None = None,
    sample_size: int | None = SAMPLE_SIZE,
    seed: int = SEED,
    k: int = N_SEGMENTS,
    similarity: bool = True,
) -> DataFrame:
    """Run stage 3 on a profile table and write its outputs below ``out_root``; returns the segments.

    ``similarity`` asks for the cosine of every pair of the segmented users,
    which only a sample can afford; without it, that table is written empty, so
    that the outputs of one run always belong together.
    """
    layout = SegmentLayout(out_root)
    medians = V.feature_medians(profiles)
    if sample_size is None:
        chosen = profiles
    else:
        sample = V.sample_users(profiles, sample_size, seed)
        chosen = profiles.join(F.broadcast(sample.select("user_id")), "user_id", "left_semi")
    # The z-scores feed k-means, the pairwise similarities and the statistics: computed once.
    z = materialize(V.standardize(V.impute_median(chosen, MODEL_FEATURES, medians)))
    vectors = V.feature_vectors(z)
    segments = S.kmeans_segments(vectors, k=k, seed=seed)
    segments.write.mode("overwrite").parquet(layout.segments)
    segments = spark.read.parquet(layout.segments)
    n_users = segments.count()
    compared = materialize(vectors) if similarity else vectors.limit(0)
    V.pairwise_cosine(compared, max_users=n_users).write.mode("overwrite").parquet(layout.similarity)
    S.segment_stats(z, segments, k).write.mode("overwrite").parquet(layout.segment_stats)
    if metrics_path is not None:
        upsert_metrics(
            spark,
            metrics_path,
            {
                "users_segmented": F.lit(n_users).cast("bigint"),
                "n_segments": F.lit(k).cast("int"),
                "feature_names": F.array(*[F.lit(f) for f in MODEL_FEATURES]),
            },
        )
    return segments


def segment_users(
    spark: SparkSession,
    features_path: str,
    out_root: str,
    metrics_path: str | None = None,
    sample_size: int | None = SAMPLE_SIZE,
    seed: int = SEED,
    k: int = N_SEGMENTS,
) -> DataFrame:
    """Stage 3 from the written user feature table."""
    profiles = read_user_features(spark, features_path)
    return segment_profiles(spark, profiles, out_root, metrics_path, sample_size, seed, k)


def read_segmentation(spark: SparkSession, out_root: str) -> dict[str, DataFrame]:
    """Reload the segment, similarity and segment-statistics tables written by stage 3."""
    layout = SegmentLayout(out_root)
    return {
        "segments": spark.read.parquet(layout.segments),
        "similarity": spark.read.parquet(layout.similarity),
        "segment_stats": spark.read.parquet(layout.segment_stats),
    }
