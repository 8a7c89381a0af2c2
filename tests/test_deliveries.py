"""Sources that arrive in several files, or again, and exports with awkward names and fields."""

import os
import pathlib

import pytest
from pyspark.sql import functions as F

from shopflow.operators.clean import clean_events
from shopflow.operators.metrics import metrics_single_pass
from shopflow.operators.reports import approx_feature_quantiles, describe_features
from shopflow.operators.segments import pca_explained_variance, pca_projection
from shopflow.operators.vectors import standardize
from shopflow.plans import profile_reports
from shopflow.plans.stream_reports import announce_exports
from shopflow.schema import MODEL_FEATURES, RAW_COLUMNS, USER_FEATURE_SCHEMA
from shopflow.sources.tables import read_shop_events
from shopflow.streaming.ingest_stream import run_streaming_ingest, start_delivered_ingest
from tests.compare import assert_same_rows

LINE = "2019-10-01 00:00:00 UTC,view,1,2,{code},{brand},3.5,7,s"


def write_export(folder, name, lines):
    os.makedirs(os.path.dirname(f"{folder}/{name}"), exist_ok=True)
    with open(f"{folder}/{name}", "w") as file:
        file.write("\n".join([",".join(RAW_COLUMNS), *lines, ""]))


def test_stream_keeps_every_file_of_a_source(spark, sf0001, tmp_out):
    raw = read_shop_events(spark, sf0001)
    raw.repartition(6).write.parquet(f"{tmp_out}/in")
    streamed = run_streaming_ingest(spark, f"{tmp_out}/in", f"{tmp_out}/out")
    want = clean_events(raw)
    assert streamed.count() == want.count()
    assert streamed.select(want.columns).exceptAll(want).isEmpty()


def test_constant_missing_and_single_profiles(spark, sf0001):
    constant = spark.range(3).select(F.col("id").alias("user_id"), *[F.lit(0.3333).alias(c) for c in MODEL_FEATURES])
    assert {x for r in standardize(constant).collect() for x in r[1:]} == {0.0}
    missing = {f.name: None for f in USER_FEATURE_SCHEMA}
    one = spark.createDataFrame([{**missing, "user_id": 1}], USER_FEATURE_SCHEMA)
    assert pca_projection(one).count() == 1
    assert [r["ratio"] for r in pca_explained_variance(one).collect()] == [0.0, 0.0]
    assert describe_features(one).count() == 13
    assert approx_feature_quantiles(one).count() == len(MODEL_FEATURES)
    totals = metrics_single_pass(clean_events(read_shop_events(spark, sf0001)).limit(0))
    assert [tuple(r) for r in totals.where("grouping = 'total'").collect()] == [("total", None, 0, 0.0)]


def test_exact_quartiles_equal_reference_sql(spark, sf001, duck_sf001):
    want = duck_sf001.execute(profile_reports.EXACT_FEATURE_QUANTILES_SQL)
    assert_same_rows(profile_reports.exact_feature_quantiles(spark, sf001), want, rel=1e-12)


def test_an_export_of_many_files_is_ingested_in_one_batch(spark, sf0001, tmp_path):
    events = spark.read.parquet(f"{sf0001}/shop_events.parquet")
    events.repartition(3).write.parquet(f"{tmp_path}/shop_events.parquet")
    announce_exports(spark, str(tmp_path), f"{tmp_path}/notices")
    start_delivered_ingest(spark, f"{tmp_path}/notices", str(tmp_path)).awaitTermination()
    written = spark.read.parquet(f"{tmp_path}/clean_events")
    assert written.count() == clean_events(events).count()
    assert written.select("source", "batch").distinct().count() == written.select("source").distinct().count()


def test_an_export_in_one_file_is_written_by_many_tasks(spark, sf0001, tmp_path):
    events = spark.read.parquet(f"{sf0001}/shop_events.parquet")
    events.coalesce(1).write.parquet(f"{tmp_path}/shop_events.parquet")
    announce_exports(spark, str(tmp_path), f"{tmp_path}/notices")
    # Rows this few would otherwise be put together again.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        start_delivered_ingest(spark, f"{tmp_path}/notices", str(tmp_path)).awaitTermination()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    written = spark.read.parquet(f"{tmp_path}/clean_events")
    files = written.select("source", F.input_file_name().alias("file")).distinct().groupBy("source").count()
    assert files.agg(F.min("count")).first()[0] > 1
    assert written.count() == clean_events(events).count()
