"""Users without a source, very large values and empty inputs of the profile stage."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from shopflow.functions.columns import money_sum, round_half_up
from shopflow.operators import clean as C
from shopflow.operators import features as U
from shopflow.plans.features_stage import build_user_features
from shopflow.schema import CLEAN_EVENT_SCHEMA

RAW = "event_time string, event_type string, product_id long, price double, user_id long, source_file string"


def test_both_profile_plans_keep_users_without_a_source(spark):
    rows = [("2020-01-01 10:00:00", "view", 1, 2.0, 1, None), ("2020-01-01 10:00:00", "view", 1, 3.0, 2, "a")]
    raw = spark.createDataFrame(rows, RAW).withColumns({"brand": F.lit("b"), "category_code": F.lit("c.d")})
    clean = C.clean_events(raw)
    plans = [U.user_features_by_source(clean, narrow=narrow).orderBy("user_id").collect() for narrow in (False, True)]
    assert plans[0] == plans[1] and [(r["user_id"], r["source"]) for r in plans[0]] == [(1, None), (2, "a")]


def test_large_values_keep_their_size_when_rounded(spark):
    values = [1e15, 1e21, 922337203685477.6, 0.00005, 2.00004]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    assert [r[0] for r in df.select(round_half_up("v", 4)).collect()] == [1e15, 1e21, 922337203685477.6, 0.0001, 2.0]


def test_sums_of_money_are_exact(spark):
    prices = ["0.1"] * 10 + ["29.99", "0.000001", "999999999.99", "1000000000", "1e15", "123456789012.25"]
    df = spark.createDataFrame([(float(p),) for p in prices], "price double")
    assert df.agg(money_sum()).first()[0] == sum(map(Decimal, prices))
    assert df.where("price < 1").agg(money_sum()).first()[0] == Decimal("1.000001")
    assert df.where("price > 1e10").agg(money_sum()).first()[0] == Decimal("1000123456789012.25")
    assert df.limit(0).agg(money_sum()).first()[0] is None


def test_an_empty_clean_table_leaves_the_profiles_as_they_are(spark, tmp_out):
    row = (1, "b", 2.0, 1, 2020, 1, 10, 2, "c", "low", "a")
    clean = spark.createDataFrame([row], CLEAN_EVENT_SCHEMA)
    clean.write.parquet(f"{tmp_out}/clean")
    clean.limit(0).write.parquet(f"{tmp_out}/empty")
    build_user_features(spark, f"{tmp_out}/clean", f"{tmp_out}/profiles")
    with pytest.raises(ValueError, match="no clean events"):
        build_user_features(spark, f"{tmp_out}/empty", f"{tmp_out}/profiles")
    assert spark.read.parquet(f"{tmp_out}/profiles").count() == 1
