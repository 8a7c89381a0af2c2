"""Segments of the whole user base that are kept: the report page about them, and placing new users in them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.operators import reports as RP
from shopflow.operators import segments as S
from shopflow.operators import vectors as V
from shopflow.plans.event_reports import user_features
from shopflow.schema import MODEL_FEATURES, N_SEGMENTS, SEED
from shopflow.session import materialize, scratch_path
from shopflow.sources.tables import read_profiles


def save_segmentation(
    spark: SparkSession, profiles: DataFrame, root: str, k: int = N_SEGMENTS, seed: int = SEED
) -> None:
    """Segment all users and write what later runs need below ``root``.

    ``users`` holds each user's segment and distance to its centroid,
    ``scales`` the median, mean and deviation of each model feature, and
    ``centroids`` the mean z-scores of each segment's members.
    """
    medians = V.feature_medians(profiles)
    imputed = materialize(V.impute_median(profiles, medians=medians))
    moments = V.feature_moments(imputed)
    scales = [(f, medians[f], *moments[f]) for f in MODEL_FEATURES]
    vectors = V.feature_vectors(V.standardize(imputed, moments=moments))
    placed = vectors.join(S.kmeans_segments(vectors, k=k, seed=seed), "user_id")
    means = F.array(*[F.avg(F.col("features").getItem(i)) for i in range(len(MODEL_FEATURES))])
    centroids = materialize(placed.groupBy("segment").agg(means.alias("centroid")))
    # One centroid per segment.
    gap = F.zip_with("features", "centroid", lambda x, c: (x - c) * (x - c))
    distance = F.sqrt(F.aggregate(gap, F.lit(0.0), lambda total, d: total + d))
    users = placed.join(F.broadcast(centroids), "segment").select("user_id", "segment", distance.alias("distance"))
    users.write.mode("overwrite").parquet(f"{root}/users")
    centroids.write.mode("overwrite").parquet(f"{root}/centroids")
    spark.createDataFrame(scales, "feature string, median double, mean double, deviation double").write.mode(
        "overwrite"
    ).parquet(f"{root}/scales")


def place_users(spark: SparkSession, profiles: DataFrame, root: str) -> DataFrame:
    """``user_id, segment, distance`` of users by the segmentation saved below ``root``, which stays as it is."""
    scales = {r["feature"]: r for r in spark.read.parquet(f"{root}/scales").collect()}
    centroids = spark.read.parquet(f"{root}/centroids").orderBy("segment").collect()
    if not centroids:
        raise ValueError(f"the segmentation below {root} has no users")
    imputed = V.impute_median(profiles, medians={f: r["median"] for f, r in scales.items()})
    z = V.standardize(imputed, moments={f: (r["mean"], r["deviation"]) for f, r in scales.items()})
    centres = [r["centroid"] for r in centroids]
    number = F.element_at(F.array(*[F.lit(r["segment"]) for r in centroids]), S.nearest_segment(centres) + 1)
    return V.feature_vectors(z).select("user_id", number.alias("segment"), S.nearest_distance(centres).alias("distance"))


def segment_new_users(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Saved users with their segments, and the users of the event table placed in the same segments."""
    root = out_root or scratch_path(spark, "saved-segments")
    save_segmentation(spark, read_profiles(spark, data_dir), root)
    new = place_users(spark, user_features(spark, data_dir), root)
    saved = spark.read.parquet(f"{root}/users")
    columns = ["user_id", "segment", "distance"]
    return saved.select(F.lit("saved").alias("origin"), *columns).unionByName(
        new.select(F.lit("new").alias("origin"), *columns)
    )


def segment_report(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """The segment map of all users; every table of the page is written below ``out_root``, replacing the last run's."""
    root = out_root or scratch_path(spark, "segment-report")
    profiles = read_profiles(spark, data_dir)
    z = materialize(V.standardize(V.impute_median(profiles)))
    segments = S.kmeans_segments(V.feature_vectors(z))
    pca = S.fit_pca(profiles)
    tables = {
        "segment_profile": RP.segment_profile(S.segment_stats(z, segments)),
        "segment_summary": RP.segment_summary(profiles, segments),
        "segment_box_stats": RP.feature_box_stats(profiles, segments),
        "segment_histogram": RP.feature_histograms(profiles, segments),
        "pca_explained_variance": S.pca_explained_variance(profiles, fitted=pca),
        "segment_map": S.pca_projection(profiles, fitted=pca).join(segments, "user_id"),
    }
    for name, table in tables.items():
        table.write.mode("overwrite").parquet(f"{root}/{name}")
    shown = spark.read.parquet(f"{root}/segment_map")
    return shown.select("user_id", "segment", "pc1", "pc2", "frequency", "total_spend")
