"""Stage 4: the report tables, recomputed from every stage's written outputs on each refresh.

``refresh_report`` reloads the metrics document, the clean table, the user
features and the segments, and recomputes the KPIs, rankings, hourly and
monthly series, the PCA map and the per-segment distributions.  Nothing is
kept between refreshes, so a refresh always reflects the latest outputs.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.functions.columns import period_label, round_half_up
from shopflow.operators import metrics as M
from shopflow.operators import reports as RP
from shopflow.operators import segments as S
from shopflow.operators import vectors as V
from shopflow.plans.ingest import ingest_events
from shopflow.plans.segment_stage import segment_profiles
from shopflow.schema import TOP_BRANDS_K, TOP_CATEGORIES_K
from shopflow.session import scratch_path
from shopflow.sources.metrics_store import read_metrics_document
from shopflow.sources.parquet_store import read_clean_events
from shopflow.sources.tables import read_profiles, read_shop_events

# The columns that name an item of each report table; the others are its measures.
REPORT_ITEMS = {
    "kpis": [],
    "top_brands": ["brand"],
    "top_categories": ["category_top"],
    "hourly": ["hour"],
    "monthly_trend": ["period"],
    "pca_map": ["user_id"],
    "pca_variance": ["component"],
    "segment_sizes": ["segment"],
    "segment_profile": ["segment"],
    "segment_box": ["segment"],
    "segment_histogram": ["segment", "bin"],
    "segment_summary": ["segment", "feature"],
}


def stored_sales_tables(doc: DataFrame) -> dict[str, DataFrame]:
    """KPIs, rankings and series as the metrics document holds them."""
    per_user = F.try_divide("total_revenue", F.col("unique_users").cast("double"))
    brands = doc.select(F.explode("revenue_by_brand").alias("brand", "revenue"))
    categories = doc.select(F.explode("count_by_category").alias("category_top", "count"))
    return {
        "kpis": doc.select(
            "total_events",
            "total_revenue",
            "unique_users",
            "unique_products",
            F.coalesce(round_half_up(per_user, 2), F.lit(0.0)).alias("revenue_per_user"),
        ),
        "top_brands": M.top_k(brands, "brand", "revenue", TOP_BRANDS_K),
        "top_categories": M.top_k(categories, "category_top", "count", TOP_CATEGORIES_K),
        "hourly": doc.select(F.inline("hourly_stats")),
        "monthly_trend": doc.select(F.inline("monthly_stats")).select(
            period_label("year", "month").alias("period"),
            F.col("count").alias("events"),
            F.col("sum").alias("revenue"),
            F.col("mean").alias("mean_price"),
        ),
    }


def selected_sales_tables(clean: DataFrame) -> dict[str, DataFrame]:
    """The same tables over a selection of the clean events."""
    return {
        "kpis": M.kpi_summary(clean),
        "top_brands": M.top_brands(clean),
        "top_categories": M.top_categories(clean),
        "hourly": M.hourly_stats(clean),
        "monthly_trend": M.monthly_trend(clean),
    }


def refresh_report(
    spark: SparkSession,
    clean_path: str,
    metrics_path: str,
    profiles: DataFrame,
    segments: DataFrame,
    segment: int | None = None,
    brand: str | None = None,
    bucket: str | None = None,
) -> dict[str, DataFrame]:
    """All report tables; ``segment``, ``brand`` and ``bucket`` are the optional selectors.

    The sales tables come from the metrics document; the clean events are only
    scanned when a brand or price band is selected.
    """
    if brand is None and bucket is None:
        sales = stored_sales_tables(read_metrics_document(spark, metrics_path))
    else:
        sales = selected_sales_tables(M.filter_brand_bucket(read_clean_events(spark, clean_path), brand, bucket))
    shown = S.filter_segment(segments.select("user_id", "segment"), segment)
    stats = S.segment_stats(V.standardize(V.impute_median(profiles)), segments)
    pca = S.fit_pca(profiles)
    return sales | {
        "pca_map": S.pca_projection(profiles, fitted=pca).join(shown, "user_id"),
        "pca_variance": S.pca_explained_variance(profiles, fitted=pca),
        "segment_sizes": S.segment_sizes(segments),
        "segment_profile": RP.segment_profile(stats),
        "segment_box": RP.segment_box_stats(profiles, shown),
        "segment_histogram": RP.segment_histogram(profiles, shown),
        "segment_summary": RP.segment_summary(profiles, shown),
    }


def report_rows(tables: dict[str, DataFrame]) -> DataFrame:
    """All report tables as one: ``report, item, measure, value``, a row per number.

    ``item`` is what the number belongs to, such as a brand, a user or
    ``3/total_spend`` for a feature of a segment; it is empty for the KPIs.
    """

    def rows(report: str, table: DataFrame) -> DataFrame:
        items = REPORT_ITEMS[report]
        measures = [c for c, kind in table.dtypes if c not in items and kind != "string"]
        named = table.select(
            F.lit(report).alias("report"),
            F.concat_ws("/", *[F.col(c).cast("string") for c in items]).alias("item"),
            *[F.col(c).cast("double").alias(c) for c in measures],
        )
        return named.unpivot(["report", "item"], measures, "measure", "value")

    return reduce(DataFrame.unionByName, [rows(report, table) for report, table in tables.items()])


def report_from_tables(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Stage 1 on the event table, stage 3 over every saved profile, then one refresh of the whole report."""
    root = out_root or scratch_path(spark, "report")
    layout = ingest_events(spark, read_shop_events(spark, data_dir), f"{root}/ingest").layout
    profiles = read_profiles(spark, data_dir)
    segments = segment_profiles(spark, profiles, f"{root}/segmentation", sample_size=None, similarity=False)
    return report_rows(refresh_report(spark, layout.clean, layout.metrics, profiles, segments))
