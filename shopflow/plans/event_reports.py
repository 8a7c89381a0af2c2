"""Named reports over the raw event table of a data folder.

Each function takes a session and the folder holding ``shop_events.parquet``,
reads the events, cleans them and returns one report as a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.operators import baskets, past_profiles
from shopflow.operators import clean as C
from shopflow.operators import features as U
from shopflow.operators import metrics as M
from shopflow.operators import visits
from shopflow.functions.columns import category_top, money_sum
from shopflow.plans.features_stage import build_user_features as stage_two
from shopflow.plans.ingest import ingest_events, reingest_sources
from shopflow.streaming.incremental import finish_state, fold_batch
from shopflow.session import scratch_path
from shopflow.sources.metrics_store import read_metrics_document, write_metrics_document
from shopflow.sources.parquet_store import read_clean_events, write_clean_events
from shopflow.sources.tables import read_shop_events


def _clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.clean_events(read_shop_events(spark, data_dir))


def clean_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return _clean(spark, data_dir)


def filter_positive_price(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.filter_positive_price(read_shop_events(spark, data_dir))


def drop_null_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.drop_null_users(read_shop_events(spark, data_dir))


def fill_unknown(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.fill_unknown(read_shop_events(spark, data_dir))


def parse_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.parse_event_time(read_shop_events(spark, data_dir))


def rejected_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.rejected_row_counts(read_shop_events(spark, data_dir))


def event_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.event_totals(_clean(spark, data_dir))


def distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.distinct_counts(_clean(spark, data_dir))


def kpi_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.kpi_summary(_clean(spark, data_dir))


def purchase_kpi_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five headline figures over purchase events only (the default counts every event type)."""
    return M.kpi_summary(C.clean_events(read_shop_events(spark, data_dir), event_types=["purchase"]))


def revenue_by_brand(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.revenue_by_brand(_clean(spark, data_dir))


def count_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.count_by_category(_clean(spark, data_dir))


def top_brands(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.top_brands(_clean(spark, data_dir))


def top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.top_categories(_clean(spark, data_dir))


def hourly_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.hourly_stats(_clean(spark, data_dir))


def monthly_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.monthly_stats(_clean(spark, data_dir))


def monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.monthly_trend(_clean(spark, data_dir))


def price_bucket_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.price_bucket_stats(_clean(spark, data_dir))


def metrics_single_pass(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.metrics_single_pass(_clean(spark, data_dir))


def metrics_document(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """The metrics document, written as JSON and read back with its declared schema."""
    path = out_path or scratch_path(spark, "metrics-document")
    write_metrics_document(M.metrics_document(_clean(spark, data_dir)), path)
    return read_metrics_document(spark, path)


def clean_parquet_sink(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Clean events written as Parquet with one folder per source, read back from the folder."""
    path = out_path or scratch_path(spark, "clean-events")
    write_clean_events(_clean(spark, data_dir), path)
    return read_clean_events(spark, path)


def ingest_shop_events(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Stage 1 on the typed event table; returns the clean rows read back from the written table."""
    root = out_root or scratch_path(spark, "ingest")
    result = ingest_events(spark, read_shop_events(spark, data_dir), root)
    return read_clean_events(spark, result.layout.clean)


def build_user_features(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Stage 1 then stage 2: per-source features merged per user, written as the user feature table."""
    root = out_root or scratch_path(spark, "features-job")
    result = ingest_events(spark, read_shop_events(spark, data_dir), f"{root}/ingest", write_metrics=False)
    return stage_two(spark, result.layout.clean, f"{root}/user_features", method="by_source")


def rerun_one_source(
    spark: SparkSession, data_dir: str, source: str = "2019-Nov.csv", out_root: str | None = None
) -> DataFrame:
    """A full ingest followed by a re-ingest of one source, as after a corrected export arrives.

    The re-ingest replaces only that source's partition; returns events and
    revenue per source of the written clean table.
    """
    root = out_root or scratch_path(spark, "ingest-rerun")
    raw = read_shop_events(spark, data_dir)
    ingest_events(spark, raw, root, write_metrics=False)
    result = reingest_sources(spark, raw, root, [source])
    return source_totals(read_clean_events(spark, result.layout.clean))


def incremental_metrics(spark: SparkSession, data_dir: str, state_path: str | None = None) -> DataFrame:
    """Fold the clean rows into the saved metrics state, one source after the other, then finish it.

    The rows are first written by source, so that each fold reads only its own.
    """
    state = state_path or scratch_path(spark, "metrics-state")
    batches = scratch_path(spark, "clean-batches")
    write_clean_events(_clean(spark, data_dir), batches)
    clean = read_clean_events(spark, batches)
    for row in clean.select("source").distinct().collect():
        fold_batch(clean.where(F.col("source") == row["source"]), state)
    return finish_state(spark, state)


def source_totals(clean: DataFrame) -> DataFrame:
    """Events and revenue (cents, halves up) per source of a clean table."""
    return clean.groupBy("source").agg(
        F.count(F.lit(1)).alias("events"),
        F.round(money_sum("price"), 2).cast("double").alias("revenue"),
    )


def leading_brand(clean: DataFrame) -> DataFrame:
    """One row: the named brand (not 'unknown') with most revenue, ties to the smallest name."""
    named = M.revenue_by_brand(clean.where(F.col("brand") != F.lit("unknown")))
    return M.top_k(named, "brand", "revenue", 1).select("brand")


def leading_brand_headline(spark: SparkSession, data_dir: str, bucket: str | None = "mid") -> DataFrame:
    """Headline figures of the best-selling named brand, within one price band.

    This is the report's default brand selection: the brand list is ranked by
    revenue and its first named entry is pre-selected.  The brand is found
    and applied inside one plan (a semi-join against a one-row table), so no
    value travels through the driver.
    """
    clean = _clean(spark, data_dir)
    chosen = F.broadcast(leading_brand(clean))
    selected = clean.join(chosen, "brand", "left_semi")
    return M.brand_bucket_headline(selected, None, bucket)


def user_spend_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return U.user_spend_stats(_clean(spark, data_dir))


def user_activity_span(spark: SparkSession, data_dir: str) -> DataFrame:
    return U.user_activity_span(_clean(spark, data_dir))


def user_category_entropy(spark: SparkSession, data_dir: str) -> DataFrame:
    return U.user_category_entropy(_clean(spark, data_dir))


def user_top_brand(spark: SparkSession, data_dir: str) -> DataFrame:
    return U.user_top_brand(_clean(spark, data_dir))


def user_brand_loyalty(spark: SparkSession, data_dir: str) -> DataFrame:
    return U.user_brand_loyalty(_clean(spark, data_dir))


def user_peak_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return U.user_peak_hour(_clean(spark, data_dir))


def user_weekend_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    return U.user_weekend_ratio(_clean(spark, data_dir))


def user_dominant_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    return U.user_dominant_bucket(_clean(spark, data_dir))


def user_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return U.user_features(_clean(spark, data_dir), narrow=True)


def user_features_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    return U.user_features_by_source(_clean(spark, data_dir), narrow=True)


def share_within_user(spark: SparkSession, data_dir: str) -> DataFrame:
    return U.share_within_user(_clean(spark, data_dir))


def user_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every shopper's visits, told apart by pauses of over half an hour."""
    return visits.user_visits(read_shop_events(spark, data_dir))


def abandoned_carts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products left in the cart of a session, for reminders."""
    return baskets.abandoned_carts(read_shop_events(spark, data_dir))


def viewed_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """For the page of every product, the ten others that share most sessions with it."""
    return baskets.viewed_together(read_shop_events(spark, data_dir))


def events_with_past_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every event with its shopper's profile as known before that month, as training data for models."""
    return past_profiles.events_with_past_profile(read_shop_events(spark, data_dir))


def split_single_multi_source(spark: SparkSession, data_dir: str) -> DataFrame:
    return U.split_single_multi_source(_clean(spark, data_dir))


# Reference SQL (DuckDB) for the headline of the leading named brand in the 'mid' band.
LEADING_BRAND_HEADLINE_SQL = f"""
WITH clean AS ({C.CLEAN_EVENTS_SQL}),
b AS (
  SELECT brand FROM clean WHERE brand <> 'unknown' GROUP BY brand
  ORDER BY sum(CAST(price AS DECIMAL(18,6))) DESC, brand LIMIT 1
)
SELECT CAST(count(*) AS BIGINT) AS total_events,
       coalesce(CAST(round(sum(CAST(price AS DECIMAL(18,6))), 2) AS DOUBLE), 0.0) AS total_revenue,
       CAST(count(DISTINCT user_id) AS BIGINT) AS unique_users
FROM clean WHERE brand IN (SELECT brand FROM b) AND price_bucket = 'mid'
"""

SOURCE_TOTALS_SQL = f"""
WITH clean AS ({C.CLEAN_EVENTS_SQL})
SELECT source, CAST(count(*) AS BIGINT) AS events,
       CAST(round(sum(CAST(price AS DECIMAL(18,6))), 2) AS DOUBLE) AS revenue
FROM clean GROUP BY source
"""

PURCHASE_KPI_SUMMARY_SQL = M.KPI_SUMMARY_SQL.replace(
    "FROM shop_events", "FROM (SELECT * FROM shop_events WHERE event_type = 'purchase') AS shop_events"
)


SESSION_FUNNEL_SQL = f"""
WITH clean AS ({C.CLEAN_EVENTS_SQL.replace("SELECT product_id,", "SELECT user_session, event_type, product_id,")})
SELECT category_top,
       count(DISTINCT user_session) AS sessions,
       count(DISTINCT user_session) FILTER (event_type = 'view') AS viewed,
       count(DISTINCT user_session) FILTER (event_type = 'cart') AS carted,
       count(DISTINCT user_session) FILTER (event_type = 'purchase') AS purchased,
       purchased / sessions AS purchase_rate
FROM clean WHERE user_session IS NOT NULL GROUP BY category_top
"""


def session_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per top-level category, the shopping sessions that viewed, carted and bought something.

    Events are first reduced to one row per session and category, so a busy
    session or category never meets in one task.
    """
    steps = {"viewed": "view", "carted": "cart", "purchased": "purchase"}
    did = [F.max(F.coalesce(F.col("event_type") == step, F.lit(False))).alias(name) for name, step in steps.items()]
    kept = read_shop_events(spark, data_dir).where(C.keep_condition() & F.col("user_session").isNotNull())
    events = kept.select("user_session", "event_type", category_top().alias("category_top"))
    sessions = events.groupBy("category_top", "user_session").agg(*did)
    counts = sessions.groupBy("category_top").agg(
        F.count(F.lit(1)).alias("sessions"), *[F.count_if(name).alias(name) for name in steps]
    )
    return counts.withColumn("purchase_rate", F.col("purchased") / F.col("sessions"))
