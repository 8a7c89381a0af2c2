"""Named reports that take the event table of a data folder as a stream, one monthly export at a time.

Progress and state are below ``out_root``; a run that was stopped goes on from there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopflow.session import scratch_path
from shopflow.sources.tables import read_shop_events, table_path
from shopflow.streaming.deliveries import announce, delivery_order
from shopflow.streaming.hourly_revenue import run_hourly_revenue
from shopflow.streaming.live_profiles import run_live_profiles


def announce_exports(spark: SparkSession, data_dir: str, notices: str) -> None:
    """Announce every export of the event table, the earliest month first."""
    sources = [r["source_file"] for r in read_shop_events(spark, data_dir).select("source_file").distinct().collect()]
    for source in delivery_order(sources):
        announce(spark, notices, source, table_path(data_dir, "shop_events"))


def hourly_revenue_stream(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Revenue of every hour; events over a day behind the latest one known before their delivery count as late."""
    root = out_root or scratch_path(spark, "hourly-revenue")
    announce_exports(spark, data_dir, f"{root}/notices")
    return run_hourly_revenue(spark, f"{root}/notices", root)


def live_user_profiles(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """For every export, the users with new events and what their profiles became."""
    root = out_root or scratch_path(spark, "live-profiles")
    announce_exports(spark, data_dir, f"{root}/notices")
    return run_live_profiles(spark, f"{root}/notices", root)
