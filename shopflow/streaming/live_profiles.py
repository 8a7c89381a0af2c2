"""Shoppers' profiles kept current while deliveries stream in, with what each delivery changed.

A profile follows from counts that can be added up. The counts of a delivery are
stored in one part together with those of some deliveries before it: part ``n``
holds as many of the latest deliveries as the largest power of two that divides
``n + 1``. So all deliveries up to any number are in a few parts (three of them
for the first seven), each delivery is merged again only a few times, and no
part is ever changed. Finished deliveries are never read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.operators.clean import clean_events
from shopflow.operators.features import compact_feature_counts, features_from_counts, merge_feature_counts
from shopflow.schema import USER_FEATURE_COLUMNS, USER_FEATURE_SCHEMA
from shopflow.session import materialize
from shopflow.streaming.deliveries import read_version, take_deliveries, write_version

PROFILE = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in USER_FEATURE_SCHEMA)


def parts_up_to(number: int) -> list[int]:
    """The parts that together hold the deliveries from 0 to ``number`` once each."""
    parts, end = [], number + 1
    while end:
        parts.append(end - 1)
        end &= end - 1
    return parts


def parts_within(number: int) -> list[int]:
    """The earlier parts that part ``number`` takes in beside its own delivery."""
    width = (number + 1) & -(number + 1)
    return [p for p in parts_up_to(number - 1) if p > number - width]


def fold_delivery(spark: SparkSession, clean: DataFrame, source: str, number: int, root: str) -> None:
    """Store the counts of a delivery and the profiles it changed, and bring the profile table up to date."""
    counts = materialize(compact_feature_counts(clean))

    def stored(parts: list[int]) -> DataFrame:
        paths = [f"{root}/counts/{p}" for p in parts]
        return spark.read.schema(counts.schema).parquet(*paths) if paths else counts.limit(0)

    merged = merge_feature_counts(counts.unionByName(stored(parts_within(number))))
    merged.select(*counts.columns).write.mode("overwrite").parquet(f"{root}/counts/{number}")
    users = counts.select("user_id").distinct()
    history = stored(parts_up_to(number)).join(users, "user_id", "left_semi")
    changed = features_from_counts(merge_feature_counts(history)).select(*USER_FEATURE_COLUMNS)
    path = f"{root}/changes/delivery={number}"
    changed.select(F.lit(source).alias("source"), "*").write.mode("overwrite").parquet(path)
    unchanged = read_version(spark, f"{root}/profiles", number - 1, PROFILE).join(users, "user_id", "left_anti")
    written = spark.read.schema(f"source string, {PROFILE}").parquet(path).drop("source")
    write_version(unchanged.unionByName(written), f"{root}/profiles", number)


def run_live_profiles(spark: SparkSession, notices: str, root: str) -> DataFrame:
    """Take all announced deliveries; returns ``source`` and the profile of every user that each delivery changed.

    May be stopped at any point and run again. The table of current profiles is below ``root``.
    """

    def handle(events: DataFrame, source: str, number: int) -> None:
        fold_delivery(spark, clean_events(events), source, number, root)

    take_deliveries(spark, notices, f"{root}/_progress", handle)
    return spark.read.schema(f"source string, {PROFILE}").parquet(f"{root}/changes").select("source", *USER_FEATURE_COLUMNS)
