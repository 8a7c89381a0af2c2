"""Profiles folded source by source equal those of all events, also after a source is delivered again."""

from __future__ import annotations

from shopflow.operators.features import USER_FEATURES_SQL, user_features
from shopflow.sources.parquet_store import read_clean_events, read_user_features
from shopflow.streaming.profiles import fold_source, incremental_user_features
from tests.compare import assert_same_rows


def test_folded_profiles_equal_a_full_computation(spark, sf001, duck_sf001, tmp_out):
    got = incremental_user_features(spark, sf001, tmp_out)
    assert_same_rows(got, duck_sf001.execute(USER_FEATURES_SQL), rel=1e-9, abs_tol=1.01e-4)

    clean = read_clean_events(spark, f"{tmp_out}/ingest/clean_events")
    first, second = [r["source"] for r in clean.select("source").distinct().orderBy("source").limit(2).collect()]
    state, profiles = f"{tmp_out}/state", f"{tmp_out}/profiles"
    corrected = clean.where((clean["source"] != first) | (clean["user_id"] % 2 == 0)).where(clean["source"] != second)
    for source in (first, second):
        fold_source(spark, corrected.where(corrected["source"] == source), source, state, profiles)
    want = {r["user_id"]: r for r in user_features(corrected).collect()}
    found = {r["user_id"]: r for r in read_user_features(spark, profiles).collect()}
    assert found.keys() == want.keys()
    for user, row in want.items():
        for name, value in row.asDict().items():
            close = abs(found[user][name] - value) < 1.01e-4 if isinstance(value, float) else found[user][name] == value
            assert close, (user, name)
