"""User profiles kept current as exports arrive, from mergeable counts of each source.

The state holds, for every source, each user's event count, spend, price range
and activity span and how often they chose each brand, category, hour and price
band. Profiles computed from the sum of these counts equal those computed from
all events, which merging finished profiles could not give.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopflow.operators.features import compact_feature_counts, features_from_counts, merge_feature_counts
from shopflow.plans.ingest import ingest_events
from shopflow.session import scratch_path
from shopflow.sources.parquet_store import read_clean_events, read_user_features, source_folder, write_user_features
from shopflow.sources.tables import read_shop_events


def fold_source(spark: SparkSession, clean: DataFrame, source: str, state_path: str, profiles_path: str) -> None:
    """Put the clean events of one source in place of what the state holds of it, and rewrite the profiles.

    Events of other sources are not read again. A source without clean events
    leaves nothing behind, and users that no source holds any more disappear.
    """
    compact_feature_counts(clean).write.mode("overwrite").parquet(source_folder(spark, state_path, source))
    counts = merge_feature_counts(spark.read.parquet(state_path))
    write_user_features(features_from_counts(counts), profiles_path)


def incremental_user_features(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Fold the sources of the event table one at a time; returns the profile table after the last."""
    root = out_root or scratch_path(spark, "current-profiles")
    raw = read_shop_events(spark, data_dir)
    clean = ingest_events(spark, raw, f"{root}/ingest", write_metrics=False).layout.clean
    # One name per delivered export.
    for row in raw.select("source_file").distinct().orderBy("source_file").collect():
        source = row["source_file"]
        events = read_clean_events(spark, clean, sources=[source])
        fold_source(spark, events, source, f"{root}/state", f"{root}/profiles")
    return read_user_features(spark, f"{root}/profiles")
