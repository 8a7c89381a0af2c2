"""The odd copy of the tables (nulls, repeated rows, repeated keys) against reference SQL."""

from __future__ import annotations

import os

import duckdb
import pytest

from shopflow.operators import clean as C
from shopflow.operators import features as U
from shopflow.operators import metrics as M
from shopflow.plans import event_reports as R
from shopflow.plans import profile_reports as P
from tests.compare import assert_same_rows
from tests.conftest import TABLES, data_root

CASES = [
    (R.clean_events, C.CLEAN_EVENTS_SQL, 0.0),
    (R.rejected_row_counts, C.REJECTED_ROW_COUNTS_SQL, 0.0),
    (R.parse_event_time, C.PARSE_EVENT_TIME_SQL, 0.0),
    (R.kpi_summary, M.KPI_SUMMARY_SQL, 0.0),
    (R.metrics_single_pass, M.METRICS_SINGLE_PASS_SQL, 0.0),
    (R.price_bucket_stats, M.PRICE_BUCKET_STATS_SQL, 1.01e-4),
    (R.top_brands, M.TOP_BRANDS_SQL, 0.0),
    (R.user_features, U.USER_FEATURES_SQL, 1.01e-4),
    (R.split_single_multi_source, U.SPLIT_SINGLE_MULTI_SOURCE_SQL, 0.0),
    (P.impute_median, P.IMPUTE_MEDIAN_SQL, 0.0),
    (P.standardize_features, P.STANDARDIZE_FEATURES_SQL, 0.0),
    (P.describe_features, P.DESCRIBE_FEATURES_SQL, 0.0),
    (P.sample_users, P.SAMPLE_USERS_SQL, 0.0),
]


@pytest.fixture(scope="module")
def odd_dir():
    return os.path.join(data_root(), "odd")


@pytest.fixture(scope="module")
def duck_odd(odd_dir):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{odd_dir}/{t}.parquet')")
    yield con
    con.close()


@pytest.mark.parametrize("job, sql, tol", CASES, ids=[c[0].__name__ for c in CASES])
def test_odd_matches_reference_sql(spark, odd_dir, duck_odd, job, sql, tol):
    assert_same_rows(job(spark, odd_dir), duck_odd.execute(sql), rel=1e-9, abs_tol=max(1e-9, tol))
