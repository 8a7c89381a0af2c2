"""Named reports over the saved user profiles (``profile_snapshots``) of a data folder.

Each function takes a session and the folder holding ``profile_snapshots.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopflow.operators import reports as RP
from shopflow.operators import segments as S
from shopflow.operators import similar
from shopflow.operators import vectors as V
from shopflow.schema import MODEL_FEATURES
from shopflow.plans.segment_stage import segment_profiles
from shopflow.session import scratch_path
from shopflow.sources.tables import read_profiles


def impute_median(spark: SparkSession, data_dir: str) -> DataFrame:
    return V.impute_median(read_profiles(spark, data_dir))


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return V.standardize(V.impute_median(read_profiles(spark, data_dir)))


def feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    return V.feature_vectors(standardize_features(spark, data_dir))


def l2_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    return V.l2_normalize(feature_vectors(spark, data_dir))


def sample_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return V.sample_users(read_profiles(spark, data_dir))


def cosine_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    return V.cosine_similarity(read_profiles(spark, data_dir))


def similarity_block(spark: SparkSession, data_dir: str) -> DataFrame:
    return V.similarity_block(read_profiles(spark, data_dir))


def kmeans_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.kmeans_segments(feature_vectors(spark, data_dir))


def similar_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most similar other users of every user."""
    return similar.similar_users(feature_vectors(spark, data_dir))


def pca_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.pca_projection(read_profiles(spark, data_dir))


def pca_explained_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.pca_explained_variance(read_profiles(spark, data_dir))


def describe_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return RP.describe_features(read_profiles(spark, data_dir))


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return RP.approx_feature_quantiles(read_profiles(spark, data_dir))


def segment_users(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Stage 3 on the saved profiles: segments of the sampled users, with all outputs written.

    The user count, segment count and feature names go into the metrics
    document below ``out_root``.
    """
    root = out_root or scratch_path(spark, "segmentation")
    return segment_profiles(spark, read_profiles(spark, data_dir), root, metrics_path=f"{root.rstrip('/')}/metrics")


def segment_all_users(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Stage 3 over every saved profile instead of a sample; z-scores are fitted on all users.

    The all-pairs similarity table is not built (it would grow with the
    square of the user count); segments and segment statistics are written.
    """
    root = out_root or scratch_path(spark, "segmentation-all")
    return segment_profiles(
        spark, read_profiles(spark, data_dir), root, metrics_path=f"{root.rstrip('/')}/metrics",
        sample_size=None, similarity=False,
    )


_MISSING = "CASE WHEN isnan(CAST({c} AS DOUBLE)) THEN NULL ELSE CAST({c} AS DOUBLE) END AS {c}"
_VALUES_SQL = "SELECT user_id, " + ", ".join(_MISSING.format(c=c) for c in MODEL_FEATURES) + " FROM profile_snapshots"

# Reference SQL (DuckDB) over ``profile_snapshots``.
IMPUTE_MEDIAN_SQL = f"""
WITH v AS ({_VALUES_SQL}),
m AS (SELECT {", ".join(f"median({c}) AS {c}" for c in MODEL_FEATURES)} FROM v)
SELECT v.user_id, {", ".join(f"coalesce(v.{c}, m.{c}) AS {c}" for c in MODEL_FEATURES)}
FROM v CROSS JOIN m
"""

STANDARDIZE_FEATURES_SQL = f"""
WITH i AS ({IMPUTE_MEDIAN_SQL}),
s AS (SELECT {", ".join(f"avg({c}) AS {c}_m, stddev_pop({c}) AS {c}_s" for c in MODEL_FEATURES)} FROM i)
SELECT i.user_id, {", ".join(f"CASE WHEN s.{c}_s = 0 THEN 0.0 ELSE (i.{c} - s.{c}_m) / s.{c}_s END AS {c}" for c in MODEL_FEATURES)}
FROM i CROSS JOIN s
"""

FEATURE_VECTORS_SQL = f"""
WITH z AS ({STANDARDIZE_FEATURES_SQL})
SELECT user_id, [{", ".join(MODEL_FEATURES)}]::DOUBLE[] AS features FROM z
"""

L2_NORMALIZE_SQL = f"""
WITH f AS ({FEATURE_VECTORS_SQL}),
n AS (SELECT user_id, features, sqrt(list_sum(list_transform(features, lambda x: x * x))) AS norm FROM f)
SELECT user_id,
       CASE WHEN norm < 1e-10 THEN list_transform(features, lambda x: 0.0)
            ELSE list_transform(features, lambda x: x / norm) END::DOUBLE[] AS unit
FROM n
"""

SAMPLE_USERS_SQL = """
SELECT user_id, CAST(rn AS INTEGER) AS rank FROM (
  SELECT user_id, row_number() OVER (ORDER BY md5('42:' || CAST(user_id AS VARCHAR)), user_id) AS rn
  FROM profile_snapshots
) WHERE rn <= 2048
"""

DESCRIBE_FEATURES_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS "column", CAST(count(v) AS BIGINT) AS count, avg(v) AS mean, stddev_samp(v) AS std,
       min(v) AS min, quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50,
       quantile_cont(v, 0.75) AS p75, max(v) AS max
FROM (SELECT CASE WHEN isnan(CAST({c} AS DOUBLE)) THEN NULL ELSE CAST({c} AS DOUBLE) END AS v FROM profile_snapshots)"""
    for c in RP.NUMERIC_PROFILE_COLUMNS
)

_SAMPLED_UNITS_SQL = f"""
v AS ({_VALUES_SQL}),
m AS (SELECT {", ".join(f"median({c}) AS {c}" for c in MODEL_FEATURES)} FROM v),
s AS ({SAMPLE_USERS_SQL}),
i AS (
  SELECT v.user_id, s.rank, {", ".join(f"coalesce(v.{c}, m.{c}) AS {c}" for c in MODEL_FEATURES)}
  FROM v JOIN s USING (user_id) CROSS JOIN m
),
st AS (SELECT {", ".join(f"avg({c}) AS {c}_m, stddev_pop({c}) AS {c}_s" for c in MODEL_FEATURES)} FROM i),
z AS (
  SELECT i.user_id, i.rank,
         [{", ".join(f"CASE WHEN st.{c}_s = 0 THEN 0.0 ELSE (i.{c} - st.{c}_m) / st.{c}_s END" for c in MODEL_FEATURES)}]::DOUBLE[] AS f
  FROM i CROSS JOIN st
),
n AS (SELECT user_id, rank, f, sqrt(list_sum(list_transform(f, lambda x: x * x))) AS norm FROM z),
u AS (
  SELECT user_id, rank, norm,
         CASE WHEN norm < 1e-10 THEN list_transform(f, lambda x: 0.0) ELSE list_transform(f, lambda x: x / norm) END AS unit
  FROM n
)"""

_PAIR_COSINE_SQL = """CASE WHEN a.user_id = b.user_id THEN (CASE WHEN a.norm >= 1e-10 THEN 1.0 ELSE 0.0 END)
            ELSE greatest(-1.0, least(1.0, list_dot_product(a.unit, b.unit))) END"""

COSINE_SIMILARITY_SQL = f"""
WITH {_SAMPLED_UNITS_SQL}
SELECT a.user_id AS user_a, b.user_id AS user_b, {_PAIR_COSINE_SQL} AS cosine
FROM u a CROSS JOIN u b
"""

SIMILARITY_BLOCK_SQL = f"""
WITH {_SAMPLED_UNITS_SQL}
SELECT a.user_id AS user_a, b.user_id AS user_b, a.rank AS rank_a, b.rank AS rank_b, {_PAIR_COSINE_SQL} AS cosine
FROM u a CROSS JOIN u b WHERE a.rank <= 100 AND b.rank <= 100
"""


EXACT_FEATURE_QUANTILES_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS feature, count(v) AS n, quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS q50,
        quantile_cont(v, 0.75) AS q75
        FROM (SELECT CASE WHEN NOT isnan({c}::double) THEN {c}::double END AS v FROM profile_snapshots)"""
    for c in MODEL_FEATURES
)


def exact_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact interpolated quartiles of each model feature, without gathering a feature's values in one task."""
    return RP.exact_feature_quantiles(read_profiles(spark, data_dir))
