"""Segments kept between runs: placing new users, the report page, and segments that start empty."""

from __future__ import annotations

import numpy as np
import pytest

from shopflow.operators import reports as RP
from shopflow.operators import segments as S
from shopflow.plans import profile_reports, saved_segments
from shopflow.plans.event_reports import user_features
from shopflow.schema import MODEL_FEATURES
from shopflow.sources.tables import read_profiles


def test_new_users_join_the_nearest_saved_segment(spark, sf0001, tmp_out):
    got = saved_segments.segment_new_users(spark, sf0001, tmp_out).toPandas()
    saved, new = (got[got.origin == o].set_index("user_id") for o in ("saved", "new"))
    vectors = profile_reports.feature_vectors(spark, sf0001).toPandas().set_index("user_id")["features"]
    z = np.stack(vectors.loc[saved.index])
    centroids = np.stack([z[saved.segment == s].mean(axis=0) for s in range(5)])
    raw = read_profiles(spark, sf0001).select(*MODEL_FEATURES).toPandas().astype(float)
    raw = raw.fillna(raw.median())
    features = user_features(spark, sf0001).toPandas().set_index("user_id").loc[new.index, list(MODEL_FEATURES)]
    scaled = ((features - raw.mean()) / raw.std(ddof=0)).to_numpy(float)
    for rows, points in ((saved, z), (new, scaled)):
        distances = np.linalg.norm(points[:, None] - centroids, axis=2)
        own = distances[np.arange(len(rows)), rows.segment]
        assert rows.distance.to_numpy() == pytest.approx(own)
        assert own == pytest.approx(distances.min(axis=1))


def test_report_page_tables_belong_together(spark, sf0001, tmp_out):
    shown = saved_segments.segment_report(spark, sf0001, tmp_out)
    profiles = read_profiles(spark, sf0001)
    assert shown.count() == profiles.count()
    for name, single in (("segment_box_stats", RP.segment_box_stats), ("segment_histogram", RP.segment_histogram)):
        table = spark.read.parquet(f"{tmp_out}/{name}")
        assert {r["feature"] for r in table.select("feature").distinct().collect()} == set(MODEL_FEATURES)
        for feature in ("total_spend", "entropy_cat"):
            want = single(profiles, shown, feature)
            got = table.where(table["feature"] == feature).select(want.columns)
            for a, b in zip(sorted(got.collect()), sorted(want.collect()), strict=True):
                assert list(a) == pytest.approx(list(b))


def test_no_segment_is_empty_when_vectors_differ(spark):
    rows = [(i, [float(x), 0.0]) for i, x in enumerate([0] * 200 + [1, 2, 3, 1000])]
    found = S.kmeans_segments(spark.createDataFrame(rows, "user_id long, features array<double>")).collect()
    assert {r["segment"] for r in found} == set(range(5))
