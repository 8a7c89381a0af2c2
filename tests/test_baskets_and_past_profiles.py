"""Carts left behind, products seen together, profiles of the past and moves between segments."""

from __future__ import annotations

import os
import random
from collections import Counter
from itertools import permutations

import duckdb
import numpy as np
import pytest

from shopflow.operators import baskets, past_profiles
from shopflow.plans import event_reports as E
from shopflow.plans.segment_moves import moves_between_segments, segment_moves
from shopflow.schema import MODEL_FEATURES
from tests.compare import assert_same_rows
from tests.conftest import data_root

RAW = (
    "event_time string, event_type string, product_id long, category_code string, brand string, price double,"
    " user_id long, user_session string, source_file string"
)
CASES = [
    (E.abandoned_carts, baskets.ABANDONED_CARTS_SQL, 1e-9),
    (E.viewed_together, baskets.VIEWED_TOGETHER_SQL, 1e-9),
    # Rounded columns may differ by one unit in the last place at exact halves.
    (E.events_with_past_profile, past_profiles.EVENTS_WITH_PAST_PROFILE_SQL, 1.01e-4),
]


def event(time, kind="view", product=1, price=1.0, user=1, session="s", code="a.b", brand="x"):
    return (f"{time} UTC", kind, product, code, brand, price, user, session, "f")


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job, sql, tolerance", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, folder, job, sql, tolerance):
    path = os.path.join(data_root(), folder)
    con = duckdb.connect()
    con.execute(f"CREATE VIEW shop_events AS SELECT * FROM read_parquet('{path}/shop_events.parquet')")
    assert_same_rows(job(spark, path), con.execute(sql), rel=1e-9, abs_tol=tolerance)


def test_only_what_follows_the_last_cart_row_settles_it(spark):
    day = "2020-01-01 10:00:0"
    rows = [
        event(day + "0", "purchase", 1), event(day + "1", "cart", 1, 5.0), event(day + "1", "cart", 1, 7.0),
        event(day + "1", "cart", 2), event(day + "1", "remove_from_cart", 2),
        event(day + "1", "cart", 3), event(day + "2", "purchase", 3, session="t"), event(day + "3", None, 3),
        event(day + "1", "cart", 4, session=None), event(day + "5", "purchase", 5),
    ]
    found = baskets.abandoned_carts(spark.createDataFrame(rows * 2, RAW)).collect()
    assert {(r["product_id"], r["cart_time"].second, r["price"]) for r in found} == {(1, 1, 7.0), (3, 1, 1.0)}
    assert len(found) == 2


@pytest.mark.parametrize("long_session", [0, 3, 6, 1000])
def test_long_sessions_count_like_short_ones(spark, long_session):
    rng = random.Random(5)
    sessions = {f"s{i}": set(rng.choices(range(40), k=rng.choice([1, 2, 4, 8]))) for i in range(60)}
    sessions |= {"crawler": set(range(60)), "second crawler": set(range(20, 70)), "alone": {99}}
    rows = [event("2020-01-01 10:00:00", product=p, session=s) for s, products in sessions.items() for p in products]
    pairs = Counter(pair for products in sessions.values() for pair in permutations(products, 2))
    want = set()
    for product in {p for p, _ in pairs}:
        others = sorted((-n, other) for (p, other), n in pairs.items() if p == product)[:4]
        want |= {(product, rank, other, -n) for rank, (n, other) in enumerate(others, 1)}
    found = baskets.viewed_together(spark.createDataFrame(rows, RAW), k=4, long_session=long_session)
    assert {tuple(r) for r in found.collect()} == want


def test_past_profile_ignores_the_month_of_the_event_and_later_ones(spark):
    rows = [
        event("2019-11-30 23:59:59", price=10.0), event("2019-11-02 08:00:00", price=20.0, code="c"),
        event("2020-02-01 00:00:00", price=1e6), event("2020-02-03 05:00:00", price=1e6), event("2020-03-01 00:00:00"),
    ]
    found = past_profiles.events_with_past_profile(spark.createDataFrame(rows, RAW)).orderBy("event_time").collect()
    assert [(r["profile_year"], r["profile_month"], r["frequency"]) for r in found] == [
        (None, None, None), (None, None, None), (2019, 11, 2), (2019, 11, 2), (2020, 2, 4),
    ]
    assert found[2]["std_price"] == pytest.approx(7.0711)
    assert (found[2]["avg_price"], found[2]["entropy_cat"], found[2]["peak_hour"], found[2]["weekend_ratio"]) == (15.0, 1.0, 8, 1.0)
    assert found[4]["std_price"] == pytest.approx(np.std([10, 20, 1e6, 1e6], ddof=1), abs=1e-4)


def test_jobs_on_sessions_and_profiles_accept_an_empty_table(spark):
    empty = spark.createDataFrame([], RAW)
    for job in (baskets.abandoned_carts, baskets.viewed_together, past_profiles.events_with_past_profile):
        assert job(empty).count() == 0


def test_moves_follow_each_user_through_the_exports(spark, sf0001, tmp_out):
    features = E.user_features_by_source(spark, sf0001).toPandas()
    moves = segment_moves(spark, sf0001, tmp_out).toPandas()
    assert len(moves) == len(features)
    months = ["2019-Oct.csv", "2019-Nov.csv", "2019-Dec.csv", "2020-Jan.csv", "2020-Feb.csv", "2020-Mar.csv", "2020-Apr.csv"]
    ordered = moves.assign(place=moves.source.map(months.index)).sort_values(["user_id", "place"])
    before = ordered.groupby("user_id").segment.shift()
    assert (before.fillna(-1) == ordered.previous_segment.fillna(-1)).all()
    joined = features.merge(moves, on=["user_id", "source"])
    x = joined[list(MODEL_FEATURES)].to_numpy(float)
    z = (x - x.mean(axis=0)) / x.std(axis=0)
    centroids = np.stack([z[joined.segment == s].mean(axis=0) for s in range(5)])
    distances = np.linalg.norm(z[:, None] - centroids, axis=2)
    own = distances[np.arange(len(z)), joined.segment]
    assert (own <= distances.min(axis=1) * (1 + 1e-9)).all()
    assert spark.read.parquet(f"{tmp_out}/moves").agg({"users": "sum"}).first()[0] == len(moves)
    means = spark.read.parquet(f"{tmp_out}/segment_means").toPandas().set_index("segment")
    assert means.total_spend.to_dict() == pytest.approx(joined.groupby("segment").total_spend.mean().to_dict())


def test_unnamed_exports_come_after_the_months(spark, tmp_out):
    rows = [(1, s, *[float(i * 10 + j) for j in range(len(MODEL_FEATURES))]) for i, s in enumerate(["b", "B", "2020-Jan.csv", "2019-Oct.csv"])]
    schema = "user_id long, source string, " + ", ".join(f"{f} double" for f in MODEL_FEATURES)
    found = {r["source"]: r for r in moves_between_segments(spark.createDataFrame(rows, schema), tmp_out).collect()}
    order = ["2019-Oct.csv", "2020-Jan.csv", "B", "b"]
    assert [found[s]["previous_segment"] for s in order] == [None] + [found[s]["segment"] for s in order[:-1]]
