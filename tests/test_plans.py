"""Physical-plan checks: one scan per report, pushed filters, pruned columns, no Python in hot paths."""

from __future__ import annotations

import contextlib
import io
import os
import re
import tempfile

from shopflow.operators import clean as C
from shopflow.operators import features as U
from shopflow.operators import metrics as M
from shopflow.plans import event_reports
from shopflow.sources.tables import read_shop_events

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def plan_of(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


def _scans(plan: str, source: str = "parquet") -> int:
    """Scans of a file source (small in-memory domain tables are not counted)."""
    return len(re.findall(rf"^\(\d+\) Scan {source}", plan, flags=re.M))


def test_clean_pushes_filter_and_prunes_columns(spark, sf0001):
    plan = plan_of(U.user_features(C.clean_events(read_shop_events(spark, sf0001))))
    assert "PushedFilters: [IsNotNull(user_id)]" in plan
    read_schema = re.search(r"ReadSchema: struct<([^>]*)>", plan).group(1)
    assert "user_session" not in read_schema and "event_type" not in read_schema and "category_id" not in read_schema
    assert not any(node in plan for node in PYTHON_NODES)


def test_user_features_single_scan_and_partitioned_window(spark, sf0001):
    plan = plan_of(U.user_features(C.clean_events(read_shop_events(spark, sf0001))))
    assert _scans(plan) == 1
    assert "Expand" in plan
    windows = re.findall(r"windowspecdefinition\(([^,]*)", plan)
    assert windows and all("user_id" in w for w in windows)


def test_metrics_single_pass_reads_once(spark, sf0001):
    plan = plan_of(M.metrics_single_pass(C.clean_events(read_shop_events(spark, sf0001))))
    assert _scans(plan) == 1


def test_top_k_is_take_ordered(spark, sf0001):
    plan = plan_of(M.top_brands(C.clean_events(read_shop_events(spark, sf0001))))
    assert "TakeOrderedAndProject" in plan


def test_profile_reports_count_choices_without_prices(spark, sf0001):
    for report in (event_reports.user_features, event_reports.user_features_by_source):
        expanded = re.findall(r"^\(\d+\) Expand.*\nInput \[\d+\]: \[(.*)\]", plan_of(report(spark, sf0001)), flags=re.M)
        assert expanded and not any("price#" in columns for columns in expanded)


def test_profile_reports_hold_rows_only_for_categories_and_brands(spark, sf0001):
    for report in (event_reports.user_features, event_reports.user_features_by_source):
        plan = plan_of(report(spark, sf0001))
        expanded = re.findall(r"^\(\d+\) Expand.*\nInput \[\d+\]: \[(.*)\]", plan, flags=re.M)
        assert expanded and not any(c in columns for columns in expanded for c in ("hour#", "price_bucket#"))
        assert "Window" not in plan


def test_stored_counts_hold_prices_once_per_user(spark, sf0001):
    clean = C.clean_events(read_shop_events(spark, sf0001))
    counts = U.compact_feature_counts(clean)
    assert counts.where("spend IS NOT NULL").count() == clean.select("user_id").distinct().count()
