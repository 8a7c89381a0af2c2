"""The refreshed report: every table is there, and its numbers equal those of the events and profiles."""

from __future__ import annotations

import pytest

from shopflow.operators import metrics as M
from shopflow.operators.metrics import KPI_SUMMARY_SQL, MONTHLY_TREND_SQL, TOP_BRANDS_SQL
from shopflow.plans import report
from shopflow.sources.parquet_store import read_clean_events


@pytest.fixture(scope="module")
def refreshed(spark, sf001, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("report"))
    rows = report.report_from_tables(spark, sf001, root).collect()
    return root, {(r["report"], r["item"], r["measure"]): r["value"] for r in rows}, len(rows)


def test_every_table_is_returned_once(refreshed, duck_sf001):
    _, found, n = refreshed
    assert {name for name, _, _ in found} == set(report.REPORT_ITEMS)
    assert len(found) == n
    users = duck_sf001.execute("SELECT count(*) FROM profile_snapshots").fetchone()[0]
    assert sum(1 for name, _, measure in found if (name, measure) == ("pca_map", "pc1")) == users
    spenders = duck_sf001.execute(
        "SELECT count(*) FROM profile_snapshots WHERE total_spend IS NOT NULL AND NOT isnan(total_spend)"
    ).fetchone()[0]
    for table, expected in (("segment_sizes", users), ("segment_histogram", spenders), ("segment_box", spenders)):
        assert sum(v for (name, _, measure), v in found.items() if (name, measure) == (table, "n")) == expected


def test_sales_equal_the_events(refreshed, duck_sf001):
    _, found, _ = refreshed
    kpis = duck_sf001.execute(KPI_SUMMARY_SQL).df().iloc[0]
    for measure, value in kpis.items():
        assert found["kpis", "", measure] == pytest.approx(value)
    for row in duck_sf001.execute(TOP_BRANDS_SQL).df().itertuples():
        assert found["top_brands", row.brand, "revenue"] == pytest.approx(row.revenue)
        assert found["top_brands", row.brand, "rank"] == row.rank
    for row in duck_sf001.execute(MONTHLY_TREND_SQL).df().itertuples():
        assert found["monthly_trend", row.period, "revenue"] == pytest.approx(row.revenue)


def test_stored_tables_equal_a_scan_of_everything(spark, refreshed):
    root, _, _ = refreshed
    clean = read_clean_events(spark, f"{root}/ingest/clean_events")
    stored = report.stored_sales_tables(report.read_metrics_document(spark, f"{root}/ingest/metrics"))
    scanned = report.selected_sales_tables(M.filter_brand_bucket(clean, None, None))
    for name, table in scanned.items():
        assert stored[name].columns == table.columns
        for a, b in zip(sorted(stored[name].collect()), sorted(table.collect()), strict=True):
            assert list(a) == pytest.approx(list(b))


def test_very_large_prices_add_up(spark):
    clean = spark.createDataFrame([(1, 1, 2e13), (2, 1, 0.5)], "user_id long, product_id long, price double")
    assert M.kpi_summary(clean).first()["total_revenue"] == 20000000000000.5
