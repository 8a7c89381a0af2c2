"""Answers from saved summaries against exact ones."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest

from shopflow.operators.clean import CLEAN_EVENTS_SQL, clean_events
from shopflow.plans import summary_reports as R
from shopflow.sources.tables import read_shop_events
from shopflow.streaming import summaries as S
from tests.compare import assert_same_rows


def test_retention_of_small_months_is_exact(spark, sf001, duck_sf001):
    assert_same_rows(R.brand_retention(spark, sf001), duck_sf001.execute(R.BRAND_RETENTION_SQL))


def test_retention_of_large_months_is_close(spark):
    # Two exports that share a month; half of its users come back in January.
    months = {("a", 2019, 12): (0, 60_000), ("b", 2019, 12): (40_000, 100_000), ("b", 2020, 1): (50_000, 150_000)}
    parts = [
        spark.range(*users).selectExpr("id AS user_id", f"'{s}' AS source", f"{y} AS year", f"{m} AS month", "'x' AS brand")
        for (s, y, m), users in months.items()
    ]
    found = S.retention(S.brand_users(parts[0].unionAll(parts[1]).unionAll(parts[2]))).collect()
    assert len(found) == 4
    for r in found:
        assert r["users"] == pytest.approx(100_000, rel=0.03)
        assert r["returned"] == (pytest.approx(50_000, abs=0.03 * 150_000) if r["month"] == 12 else 0)


@pytest.fixture(scope="module")
def clean_rows(duck_sf001):
    return duck_sf001.execute(f"SELECT category_top, product_id, price, source FROM ({CLEAN_EVENTS_SQL})").fetchall()


def test_popular_products_keep_their_bounds(spark, sf001, clean_rows):
    events, products = Counter(r[0] for r in clean_rows), Counter(r[:2] for r in clean_rows)
    found = {(r["category_top"], r["product_id"]): r for r in R.popular_products(spark, sf001).collect()}
    for (category, product), n in products.items():
        row = found.get((category, product))
        assert row is not None or 100 * n < events[category]
        if row is not None:
            assert row["category_events"] == events[category] and 1000 * n >= 9 * events[category]
            assert row["at_least"] <= n <= row["at_most"] <= row["at_least"] + events[category] / 1000


def test_price_levels_of_chosen_exports(spark, sf001, clean_rows, tmp_out):
    for sources in (None, ["2019-Nov.csv", "2020-Jan.csv"]):
        found = R.category_price_levels(spark, sf001, tmp_out, sources).collect()
        prices = {}
        for category, _, price, source in clean_rows:
            if sources is None or source in sources:
                prices.setdefault(category, []).append(price)
        assert {r["category_top"] for r in found} == set(prices)
        for r in found:
            ordered = np.sort(prices[r["category_top"]])
            assert r["events"] == len(ordered)
            for name, q in S.PRICE_LEVELS.items():
                first, last = np.searchsorted(ordered, r[name], "left") + 1, np.searchsorted(ordered, r[name], "right")
                assert first <= last and first - 0.01 * len(ordered) - 1 <= q * len(ordered) <= last + 0.01 * len(ordered) + 1


def test_a_source_delivered_again_replaces_its_summary(spark, sf0001, tmp_out):
    events = read_shop_events(spark, sf0001)
    S.save_summaries(events, S.price_sketches, tmp_out)
    whole = {r["category_top"]: r["events"] for r in S.price_levels(S.read_summaries(spark, tmp_out)).collect()}
    november = events.where("source_file = '2019-Nov.csv'")
    S.save_summaries(november, S.price_sketches, tmp_out)
    assert {r["category_top"]: r["events"] for r in S.price_levels(S.read_summaries(spark, tmp_out)).collect()} == whole
    S.save_summaries(november.selectExpr("* EXCEPT (price)", "-1D AS price"), S.price_sketches, tmp_out)
    left = sum(r["events"] for r in S.price_levels(S.read_summaries(spark, tmp_out)).collect())
    assert left == sum(whole.values()) - clean_events(november).count()
