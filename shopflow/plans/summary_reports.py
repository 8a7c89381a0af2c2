"""Named reports from saved summaries of the exports in a data folder.

Each job saves the summaries of all exports below ``out_root`` and then answers
from them alone, for all exports or for the named ``sources``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from shopflow.operators.clean import CLEAN_EVENTS_SQL
from shopflow.session import scratch_path
from shopflow.sources.tables import read_shop_events
from shopflow.streaming import summaries as S


def _saved(spark: SparkSession, data_dir: str, summarize, out_root: str | None, sources: Sequence[str] | None) -> DataFrame:
    path = f"{out_root or scratch_path(spark, 'summaries')}/{summarize.__name__}"
    S.save_summaries(read_shop_events(spark, data_dir), summarize, path)
    return S.read_summaries(spark, path, sources)


def brand_retention(
    spark: SparkSession, data_dir: str, out_root: str | None = None, sources: Sequence[str] | None = None
) -> DataFrame:
    """For every month, the shoppers of each brand and of the whole shop, and how many come back the month after."""
    return S.retention(_saved(spark, data_dir, S.brand_users, out_root, sources))


def popular_products(
    spark: SparkSession, data_dir: str, out_root: str | None = None, sources: Sequence[str] | None = None
) -> DataFrame:
    """The products with at least a hundredth of their category's events."""
    return S.popular(_saved(spark, data_dir, S.product_counts, out_root, sources))


def category_price_levels(
    spark: SparkSession, data_dir: str, out_root: str | None = None, sources: Sequence[str] | None = None
) -> DataFrame:
    """Typical and extreme prices of each category."""
    return S.price_levels(_saved(spark, data_dir, S.price_sketches, out_root, sources))


# Reference SQL (DuckDB) over ``shop_events`` for the exact numbers of users.
BRAND_RETENTION_SQL = f"""
WITH clean AS ({CLEAN_EVENTS_SQL}),
seen AS (
  SELECT DISTINCT 'brand' AS scope, brand, year, month, year * 12 + month AS place, user_id FROM clean
  UNION ALL SELECT DISTINCT 'all', '', year, month, year * 12 + month, user_id FROM clean
)
SELECT a.scope, a.brand, a.year, a.month, count(*) AS users, count(b.user_id) AS returned
FROM seen a LEFT JOIN seen b ON a.scope = b.scope AND a.brand = b.brand AND a.user_id = b.user_id AND b.place = a.place + 1
GROUP BY a.scope, a.brand, a.year, a.month
"""
