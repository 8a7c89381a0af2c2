"""Streams of deliveries that are stopped and run again, and visits told apart by pauses."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from shopflow.operators import clean as C
from shopflow.operators import features as U
from shopflow.operators.visits import USER_VISITS_SQL, user_visits
from shopflow.plans import event_reports as E
from shopflow.plans import stream_reports as R
from shopflow.sources.tables import read_shop_events
from shopflow.streaming import hourly_revenue, live_profiles
from shopflow.streaming.deliveries import announce, delivery_order
from tests.compare import assert_same_rows

RAW = "event_time string, event_type string, product_id long, price double, user_id long, source_file string"


@pytest.fixture()
def stops(monkeypatch):
    """Makes a function of a module fail once, in its fourth call, after it has done its work."""

    def arrange(module, name):
        real, calls = getattr(module, name), []

        def failing(*args, **kwargs):
            calls.append(real(*args, **kwargs))
            if len(calls) == 4:
                raise RuntimeError("stopped")

        monkeypatch.setattr(module, name, failing)
        return calls

    return arrange


def test_visits_match_reference_sql(spark, sf001, duck_sf001):
    assert_same_rows(E.user_visits(spark, sf001), duck_sf001.execute(USER_VISITS_SQL), rel=1e-9)


def test_a_pause_of_exactly_half_an_hour_ends_no_visit(spark):
    times = ["00:00:00", "00:30:00", "01:00:00", "01:00:00", "01:30:01", "23:45:00"]
    rows = [(f"2020-01-31 {t} UTC", None, i % 2, 1.5, 1, "x") for i, t in enumerate(times)] + [("2020-02-01 00:15:00 UTC", "purchase", 3, 2.5, 1, "y")]
    found = user_visits(spark.createDataFrame(rows, RAW)).orderBy("visit_start").collect()
    assert [(r["events"], r["products"], r["purchases"], r["spend"]) for r in found] == [(4, 2, 0, 0.0), (1, 1, 0, 0.0), (2, 2, 1, 2.5)]


def test_hourly_revenue_after_a_stop(spark, sf001, duck_sf001, tmp_out, stops):
    calls = stops(hourly_revenue, "fold_hours")
    R.announce_exports(spark, sf001, f"{tmp_out}/notices")
    with pytest.raises(Exception, match="stopped"):
        hourly_revenue.run_hourly_revenue(spark, f"{tmp_out}/notices", tmp_out)
    found = hourly_revenue.run_hourly_revenue(spark, f"{tmp_out}/notices", tmp_out)
    assert len(calls) == 8
    assert_same_rows(found, duck_sf001.execute(hourly_revenue.HOURLY_REVENUE_SQL), rel=1e-9)
    hours = spark.read.parquet(f"{tmp_out}/open/0").count()
    assert 0 < hours <= 25, "only hours that may change are kept open"


def test_late_rows_are_counted_apart(spark, tmp_out):
    deliveries = {"a": ["2020-01-01 10:59:59", "2020-01-02 12:00:00"], "b": ["2020-01-01 10:30:00", "2020-01-01 11:00:00", "2020-01-01 12:00:00"]}
    for source, times in deliveries.items():
        rows = [(t, "view", 1, 2.0, 1, source) for t in times]
        spark.createDataFrame(rows, RAW).write.parquet(f"{tmp_out}/{source}")
        announce(spark, f"{tmp_out}/notices", source, f"{tmp_out}/{source}")
        found = hourly_revenue.run_hourly_revenue(spark, f"{tmp_out}/notices", tmp_out)
    hours = {r["hour_start"].day * 100 + r["hour_start"].hour: tuple(r)[1:] for r in found.collect()}
    assert hours == {110: (1, 2.0, 1, 2.0), 111: (0, 0.0, 1, 2.0), 112: (1, 2.0, 0, 0.0), 212: (1, 2.0, 0, 0.0)}


def test_live_profiles_after_a_stop(spark, sf001, tmp_out, stops):
    calls = stops(live_profiles, "fold_delivery")
    R.announce_exports(spark, sf001, f"{tmp_out}/notices")
    with pytest.raises(Exception, match="stopped"):
        live_profiles.run_live_profiles(spark, f"{tmp_out}/notices", tmp_out)
    changes = live_profiles.run_live_profiles(spark, f"{tmp_out}/notices", tmp_out).cache()
    assert len(calls) == 8
    clean = C.clean_events(read_shop_events(spark, sf001)).cache()
    sources = delivery_order([r["source"] for r in clean.select("source").distinct().collect()])
    for number in (2, len(sources) - 1):
        known = clean.where(F.col("source").isin(sources[: number + 1]))
        users = clean.where(F.col("source") == sources[number]).select("user_id").distinct()
        want = U.user_features(known).join(users, "user_id", "left_semi")
        found = changes.where(F.col("source") == sources[number]).drop("source")
        assert_same_rows(found, want, rel=1e-9, abs_tol=1.01e-4)
    current = spark.read.parquet(f"{tmp_out}/profiles/{(len(sources) - 1) % 2}")
    assert_same_rows(current, U.user_features(clean), rel=1e-9, abs_tol=1.01e-4)


def test_parts_hold_every_delivery_once():
    held = {}
    for number in range(70):
        held[number] = sorted([number] + [d for p in live_profiles.parts_within(number) for d in held[p]])
        assert sorted(d for p in live_profiles.parts_up_to(number) for d in held[p]) == list(range(number + 1))
        assert len(live_profiles.parts_up_to(number)) <= 7


def test_exports_are_delivered_by_month():
    assert delivery_order(["b", "2020-Jan.csv", "B", "2019-Oct.csv", "é"]) == ["2019-Oct.csv", "2020-Jan.csv", "B", "b", "é"]
