"""Reports over the raw event table, compared with reference SQL in DuckDB at sf0.01."""

from __future__ import annotations

import pytest

from shopflow.operators import clean as C
from shopflow.operators import features as U
from shopflow.operators import metrics as M
from shopflow.plans import event_reports as R
from tests.compare import assert_same_rows

CASES = [
    (R.clean_events, C.CLEAN_EVENTS_SQL, 0.0),
    (R.filter_positive_price, C.FILTER_POSITIVE_PRICE_SQL, 0.0),
    (R.drop_null_users, C.DROP_NULL_USERS_SQL, 0.0),
    (R.fill_unknown, C.FILL_UNKNOWN_SQL, 0.0),
    (R.parse_event_time, C.PARSE_EVENT_TIME_SQL, 0.0),
    (R.rejected_row_counts, C.REJECTED_ROW_COUNTS_SQL, 0.0),
    (R.event_totals, M.EVENT_TOTALS_SQL, 0.0),
    (R.distinct_counts, M.DISTINCT_COUNTS_SQL, 0.0),
    (R.kpi_summary, M.KPI_SUMMARY_SQL, 0.0),
    (R.purchase_kpi_summary, R.PURCHASE_KPI_SUMMARY_SQL, 0.0),
    (R.revenue_by_brand, M.REVENUE_BY_BRAND_SQL, 0.0),
    (R.count_by_category, M.COUNT_BY_CATEGORY_SQL, 0.0),
    (R.top_brands, M.TOP_BRANDS_SQL, 0.0),
    (R.top_categories, M.TOP_CATEGORIES_SQL, 0.0),
    (R.hourly_stats, M.HOURLY_STATS_SQL, 0.0),
    (R.monthly_stats, M.MONTHLY_STATS_SQL, 0.0),
    (R.monthly_trend, M.MONTHLY_TREND_SQL, 0.0),
    (R.price_bucket_stats, M.PRICE_BUCKET_STATS_SQL, 1.01e-4),
    (R.metrics_single_pass, M.METRICS_SINGLE_PASS_SQL, 0.0),
    (R.leading_brand_headline, R.LEADING_BRAND_HEADLINE_SQL, 0.0),
    (R.user_spend_stats, U.USER_SPEND_STATS_SQL, 0.0),
    (R.user_activity_span, U.USER_ACTIVITY_SPAN_SQL, 0.0),
    (R.user_category_entropy, U.USER_CATEGORY_ENTROPY_SQL, 0.0),
    (R.user_top_brand, U.USER_TOP_BRAND_SQL, 0.0),
    (R.user_brand_loyalty, U.USER_BRAND_LOYALTY_SQL, 0.0),
    (R.user_peak_hour, U.USER_PEAK_HOUR_SQL, 0.0),
    (R.user_weekend_ratio, U.USER_WEEKEND_RATIO_SQL, 0.0),
    (R.user_dominant_bucket, U.USER_DOMINANT_BUCKET_SQL, 0.0),
    (R.user_features, U.USER_FEATURES_SQL, 1.01e-4),
    (R.user_features_by_source, U.USER_FEATURES_BY_SOURCE_SQL, 1.01e-4),
    (R.share_within_user, U.SHARE_WITHIN_USER_SQL, 0.0),
    (R.session_funnel, R.SESSION_FUNNEL_SQL, 0.0),
    (R.split_single_multi_source, U.SPLIT_SINGLE_MULTI_SOURCE_SQL, 0.0),
]


@pytest.mark.parametrize("job, sql, rounding_tol", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf001, duck_sf001, job, sql, rounding_tol):
    got = job(spark, sf001)
    want = duck_sf001.execute(sql)
    # Rounded columns may differ by one unit in the last place at exact halves.
    assert_same_rows(got, want, rel=1e-9, abs_tol=max(1e-9, rounding_tol))
