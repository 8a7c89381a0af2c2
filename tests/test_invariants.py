"""Invariants that hold for any input: totals add up, ranges hold, results ignore partitioning."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from shopflow.operators import clean as C
from shopflow.operators import features as U
from shopflow.operators import metrics as M
from shopflow.sources.tables import read_shop_events
from tests.compare import spark_rows


@pytest.fixture(scope="module")
def clean(spark, sf0001):
    return C.clean_events(read_shop_events(spark, sf0001)).persist()


def test_groupings_add_up_to_total(clean):
    total = M.event_totals(clean).first()["total_events"]
    assert sum(r["count"] for r in M.hourly_stats(clean).collect()) == total
    assert sum(r["count"] for r in M.monthly_stats(clean).collect()) == total
    assert sum(r["count"] for r in M.price_bucket_stats(clean).collect()) == total
    assert sum(r["count"] for r in M.count_by_category(clean).collect()) == total
    single = M.metrics_single_pass(clean).groupBy("grouping").agg(F.sum("count").alias("c")).collect()
    assert {r["grouping"]: r["c"] for r in single} == {g: total for g in ("total", "brand", "category_top", "hour", "month", "price_bucket")}


def test_feature_ranges(clean):
    rows = U.user_features(clean, rounded=False).collect()
    cats = {r["user_id"]: r["k"] for r in clean.groupBy("user_id").agg(F.count_distinct("category_top").alias("k")).collect()}
    for r in rows:
        assert 0.0 <= r["entropy_cat"] <= math.log2(cats[r["user_id"]]) + 1e-12
        assert math.copysign(1.0, r["entropy_cat"]) == 1.0
        assert 0.0 < r["brand_loyalty"] <= 1.0
        assert 0.0 <= r["weekend_ratio"] <= 1.0
        assert 0 <= r["peak_hour"] <= 23 and 1 <= r["last_month"] <= 12 and r["span_months"] >= 1
        assert r["min_price"] <= r["avg_price"] <= r["max_price"] + 1e-9
        assert r["dominant_bucket"] in ("low", "mid", "high")


def test_shares_sum_to_one(clean):
    sums = U.share_within_user(clean).groupBy("user_id").agg(F.sum("p").alias("s")).collect()
    assert all(abs(r["s"] - 1.0) < 1e-12 for r in sums)


def test_features_ignore_partitioning(spark, clean):
    a = spark_rows(U.user_features(clean))[1]
    b = spark_rows(U.user_features(clean.repartition(7, "brand")))[1]
    c = spark_rows(U.user_features(clean.coalesce(1)))[1]
    assert sorted(a) == sorted(b) == sorted(c)


def test_metrics_ignore_partitioning(spark, clean):
    a = M.metrics_document(clean).first().asDict(recursive=True)
    b = M.metrics_document(clean.repartition(5, "hour")).first().asDict(recursive=True)
    assert a == b


def test_narrow_plan_equals_single_pass(spark, clean):
    for keys in (("user_id",), ("user_id", "source")):
        a = sorted(spark_rows(U.user_features(clean, keys=keys, rounded=False))[1])
        b = sorted(spark_rows(U.user_features(clean, keys=keys, rounded=False, narrow=True))[1])
        assert len(a) == len(b)
        for x, y in zip(a, b):
            assert x[: len(keys)] == y[: len(keys)]
            for p, q in zip(x, y):
                if isinstance(p, float):
                    assert p == pytest.approx(q, rel=1e-12, abs=1e-12)
                else:
                    assert p == q
