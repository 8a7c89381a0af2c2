"""Sinks, the metrics document, incremental state, streaming and the whole job."""

from __future__ import annotations

import csv
import glob
import io
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import functions as F

from shopflow.operators import clean as C
from shopflow.operators import metrics as M
from shopflow.plans.event_reports import SOURCE_TOTALS_SQL, source_totals
from shopflow.plans.run_all import job_layout, run_all_stages
from shopflow.schema import NULL_TOKENS, RAW_COLUMNS
from shopflow.sources.parquet_store import read_clean_events, write_clean_events
from shopflow.sources.tables import read_shop_events
from shopflow.streaming.incremental import finish_state, fold_batch
from tests.compare import spark_rows


def _row_key(r):
    return tuple(str(x) for x in r)


def _line_key(r):
    return (r[-2], r[-1])


def _same(df_a, df_b, rel=1e-9):
    ca, a = spark_rows(df_a)
    cb, b = spark_rows(df_b)
    assert ca == cb
    a = sorted(a, key=_row_key)
    b = sorted(b, key=_row_key)
    assert len(a) == len(b)
    from tests.compare import close

    bad = [(x, y) for x, y in zip(a, b) if not all(close(p, q, rel, 1e-9) for p, q in zip(x, y))]
    assert not bad, bad[:3]


def _doc_equal(d1, d2):
    r1, r2 = d1.collect()[0].asDict(recursive=True), d2.collect()[0].asDict(recursive=True)
    assert list(r1["revenue_by_brand"]) == list(r2["revenue_by_brand"])
    assert list(r1["count_by_category"].items()) == list(r2["count_by_category"].items())
    for k in ("total_events", "total_revenue", "unique_users", "unique_products"):
        assert r1[k] == r2[k], k
    for k in ("hourly_stats", "monthly_stats", "price_bucket_stats"):
        assert len(r1[k]) == len(r2[k])
        for a, b in zip(r1[k], r2[k]):
            for f in a:
                if isinstance(a[f], str):
                    assert a[f] == b[f], (k, f)
                else:
                    assert a[f] == pytest.approx(b[f], rel=1e-9, abs=1.01e-4 if k == "price_bucket_stats" else 1e-9), (k, f)
    for b, v in r1["revenue_by_brand"].items():
        assert v == pytest.approx(r2["revenue_by_brand"][b], rel=1e-12)


def test_clean_sink_roundtrip_and_partial_overwrite(spark, sf0001):
    clean = C.clean_events(read_shop_events(spark, sf0001))
    path = tempfile.mkdtemp(prefix="sink-") + "/clean"
    write_clean_events(clean, path)
    back = read_clean_events(spark, path)
    _same(back, clean)
    assert dict(back.dtypes) == dict(clean.dtypes)
    before = {f: os.path.getmtime(f) for f in glob.glob(f"{path}/source=*/*.parquet")}
    nov = [f for f in before if "2019-Nov.csv" in f]
    write_clean_events(clean.where(F.col("source") == "2019-Nov.csv"), path)
    after = {f: os.path.getmtime(f) for f in glob.glob(f"{path}/source=*/*.parquet")}
    for f, t in before.items():
        if f not in nov:
            assert after.get(f) == t, f
    _same(read_clean_events(spark, path), clean)


def test_incremental_state_is_order_free_and_replay_safe(spark, sf0001):
    clean = C.clean_events(read_shop_events(spark, sf0001)).persist()
    batch_doc = M.metrics_document(clean)
    s1 = tempfile.mkdtemp(prefix="state-") + "/s"
    sources = sorted(r["source"] for r in clean.select("source").distinct().collect())
    for source in sources:
        fold_batch(clean.where(F.col("source") == source), s1)
    fold_batch(clean.where(F.col("source") == sources[0]), s1)
    _doc_equal(finish_state(spark, s1), batch_doc)
    s2 = tempfile.mkdtemp(prefix="state-") + "/s"
    for source in reversed(sources):
        fold_batch(clean.where(F.col("source") == source), s2)
    _doc_equal(finish_state(spark, s2), batch_doc)
    s3 = tempfile.mkdtemp(prefix="state-") + "/s"
    fold_batch(clean.where(F.col("source").isin(sources[:3])), s3)
    fold_batch(clean.where(~F.col("source").isin(sources[:3])), s3)
    _doc_equal(finish_state(spark, s3), batch_doc)
    s4 = tempfile.mkdtemp(prefix="state-") + "/s"
    for batch, rest in (("a", 0), ("b", 1), ("a", 0)):
        fold_batch(clean.where(F.pmod("user_id", F.lit(2)) == rest), s4, batch)
    _doc_equal(finish_state(spark, s4), batch_doc)
    clean.unpersist()


def _stream_input(spark, data_dir):
    out = tempfile.mkdtemp(prefix="stream-in-") + "/events"
    spark.read.parquet(f"{data_dir}/shop_events.parquet").repartition("source_file").write.partitionBy("source_file").parquet(out)
    return out


def _write_exports(data_dir: str) -> str:
    con = duckdb.connect()
    rows = con.execute(
        f"SELECT file_name, text FROM read_parquet('{data_dir}/raw_lines.parquet') ORDER BY file_name, line_no"
    ).fetchall()
    root = tempfile.mkdtemp(prefix="exports-")
    files: dict[str, list[str]] = {}
    for name, text in rows:
        files.setdefault(name, []).append(text)
    for name, lines in files.items():
        path = os.path.join(root, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8", newline="") as fh:
            fh.write("\n".join(lines) + "\n")
    return root


def _python_parse(root: str) -> list[tuple]:
    """Independent parse with Python's csv module, for comparison."""
    out = []
    for path in sorted(glob.glob(f"{root}/**/*.csv", recursive=True)):
        rel = os.path.relpath(path, root)
        with open(path, encoding="utf-8", newline="") as fh:
            lines = fh.read().split("\n")
        if lines and lines[-1] == "":
            lines = lines[:-1]
        header = next(csv.reader(io.StringIO(lines[0])))
        for no, line in enumerate(lines[1:], start=2):
            if line == "":
                continue
            vals = next(csv.reader(io.StringIO(line)))
            rec = dict(zip(header, vals))
            row = []
            for c in RAW_COLUMNS:
                v = rec.get(c)
                v = None if v is None or v == "" or v in NULL_TOKENS else v
                if v is not None and c in ("product_id", "category_id", "user_id"):
                    try:
                        v = int(v)
                    except ValueError:
                        v = None
                if v is not None and c == "price":
                    try:
                        v = float(v)
                    except ValueError:
                        v = None
                row.append(v)
            out.append(tuple(row) + (rel, no))
    return out


def test_run_all_stages_by_stage_equals_one_run(spark, sf0001):
    root = _write_exports(sf0001)
    one = tempfile.mkdtemp(prefix="job-one-")
    summary = run_all_stages(spark, root, one).collect()[0]
    staged = tempfile.mkdtemp(prefix="job-staged-")
    for stage in ("ingest", "features", "segment"):
        run_all_stages(spark, root, staged, stages=(stage,))
    a, b = job_layout(one), job_layout(staged)
    _same(spark.read.parquet(a["features"]), spark.read.parquet(b["features"]))
    _same(spark.read.parquet(a["segment"] + "/segments"), spark.read.parquet(b["segment"] + "/segments"))
    assert summary["n_segments"] == 5 and summary["users_segmented"] == min(2048, spark.read.parquet(a["features"]).count())
    doc = spark.read.json(f"{a['ingest']}/metrics").collect()[0]
    assert doc["users_segmented"] == summary["users_segmented"] and len(doc["feature_names"]) == 8


def test_segmentation_outputs_roundtrip(spark, sf0001):
    from shopflow.plans.segment_stage import read_segmentation, segment_profiles
    from shopflow.sources.tables import read_profiles

    root = tempfile.mkdtemp(prefix="seg-")
    profiles = read_profiles(spark, sf0001)
    segments = segment_profiles(spark, profiles, root)
    out = read_segmentation(spark, root)
    n = profiles.count()
    assert out["segments"].count() == n == segments.count()
    assert out["similarity"].count() == n * n
    assert out["segment_stats"].count() == 5 * 8
    sizes = out["segment_stats"].where(F.col("feature") == "frequency").agg(F.sum("n")).first()[0]
    assert sizes == n


def test_command_line_runs_one_stage(spark, sf0001):
    from shopflow.__main__ import main

    root = _write_exports(sf0001)
    work = tempfile.mkdtemp(prefix="cli-")
    assert main(["--csv-root", root, "--work-root", work, "--phase", "ingest"]) == 0


def test_segment_users_records_its_summary(spark, sf0001):
    from shopflow.plans.profile_reports import segment_users

    root = tempfile.mkdtemp(prefix="seg-doc-") + "/out"
    seg = segment_users(spark, sf0001, out_root=root)
    doc = spark.read.json(f"{root}/metrics").collect()[0]
    assert doc["users_segmented"] == seg.count() and doc["n_segments"] == 5
    assert list(doc["feature_names"])[0] == "frequency" and len(doc["feature_names"]) == 8
