"""Revenue of every hour from a stream of deliveries, with late events counted apart.

Events may come up to a set time after the latest event seen before their
delivery and still correct their hour. An hour stays in the state for so long
and is then written for good. Rows that come later still are kept as late ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.functions.columns import event_timestamp, money
from shopflow.operators.clean import CLEAN_EVENTS_SQL, keep_condition
from shopflow.session import materialize
from shopflow.streaming.deliveries import read_version, take_deliveries, write_version

HOUR = 3600
DELAY_HOURS = 24

#: Hours are counted since 1970; ``latest`` is the second of the latest event so far.
HOURS = "hour long, events long, revenue decimal(38,6), latest long"


def _hours(events: DataFrame) -> DataFrame:
    """Clean events, their revenue and their latest second for every clock hour."""
    second = F.unix_timestamp(event_timestamp("event_time"))
    kept = events.where(keep_condition()).select(second.alias("second"), money("price").alias("price"))
    return kept.groupBy(F.floor(F.col("second") / HOUR).cast("long").alias("hour")).agg(
        F.count("*").alias("events"), F.sum("price").cast("decimal(38,6)").alias("revenue"), F.max("second").alias("latest")
    )


def fold_hours(spark: SparkSession, events: DataFrame, number: int, root: str, delay_hours: int = DELAY_HOURS) -> None:
    """Add a delivery to the open hours below ``root``, and write the hours that it closes and its late rows."""
    before = read_version(spark, f"{root}/open", number - 1, HOURS)
    seen = before.agg(F.max("latest")).first()[0]
    arrived = materialize(_hours(events))
    latest = max((s for s in (seen, arrived.agg(F.max("latest")).first()[0]) if s is not None), default=None)

    def over(until: int | None):
        """Whether an hour ended long enough before the second ``until`` to change no more."""
        return F.lit(False) if until is None else (F.col("hour") + 1) * HOUR <= until - delay_hours * HOUR

    arrived.where(over(seen)).write.mode("overwrite").parquet(f"{root}/late/delivery={number}")
    current = before.unionByName(arrived.where(~over(seen))).groupBy("hour").agg(
        F.sum("events").alias("events"), F.sum("revenue").cast("decimal(38,6)").alias("revenue"), F.lit(latest).cast("long").alias("latest")
    )
    current = materialize(current)
    current.where(over(latest)).write.mode("overwrite").parquet(f"{root}/closed/delivery={number}")
    write_version(current.where(~over(latest)), f"{root}/open", number)
    spark.createDataFrame([(number,)], "last long").coalesce(1).write.mode("overwrite").parquet(f"{root}/last")


def hourly_revenue(spark: SparkSession, root: str) -> DataFrame:
    """``hour_start``, ``events``, ``revenue``, ``late_events`` and ``late_revenue`` of all hours so far."""
    last = spark.read.parquet(f"{root}/last").first()["last"]
    open_hours = read_version(spark, f"{root}/open", last, HOURS)
    closed = spark.read.schema(HOURS).parquet(f"{root}/closed").select(*open_hours.columns)
    late = spark.read.schema(HOURS).parquet(f"{root}/late").select(*open_hours.columns)
    parts = open_hours.unionByName(closed).withColumn("late", F.lit(False)).unionByName(late.withColumn("late", F.lit(True)))

    def total(column: str, is_late: bool):
        return F.coalesce(F.sum(F.when(F.col("late") == is_late, F.col(column))), F.lit(0))

    return parts.groupBy(F.timestamp_seconds(F.col("hour") * HOUR).alias("hour_start")).agg(
        total("events", False).cast("long").alias("events"),
        total("revenue", False).cast("double").alias("revenue"),
        total("events", True).cast("long").alias("late_events"),
        total("revenue", True).cast("double").alias("late_revenue"),
    )


def run_hourly_revenue(spark: SparkSession, notices: str, root: str, delay_hours: int = DELAY_HOURS) -> DataFrame:
    """Take all announced deliveries and return the revenue of every hour; may be stopped and run again."""
    take_deliveries(
        spark, notices, f"{root}/_progress", lambda events, source, number: fold_hours(spark, events, number, root, delay_hours)
    )
    return hourly_revenue(spark, root)


# Reference SQL (DuckDB) over ``shop_events``, for deliveries in the order of the months.
HOURLY_REVENUE_SQL = f"""
WITH clean AS ({CLEAN_EVENTS_SQL.replace("SELECT product_id,", "SELECT CAST(substr(event_time, 1, 19) AS TIMESTAMP) AS ts, product_id,")}),
ordered AS (
  SELECT ts, price, strptime(left(source, 8), '%Y-%b') AS delivered FROM clean
),
latest AS (SELECT delivered, max(ts) AS latest FROM ordered GROUP BY delivered),
seen AS (SELECT delivered, max(latest) OVER (ORDER BY delivered ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen FROM latest),
marked AS (
  SELECT date_trunc('hour', ts) AS hour_start, price,
         coalesce(date_trunc('hour', ts) + INTERVAL 1 HOUR <= seen - INTERVAL {DELAY_HOURS} HOUR, false) AS late
  FROM ordered JOIN seen USING (delivered)
)
SELECT hour_start, count(*) FILTER (NOT late) AS events, coalesce(sum(price) FILTER (NOT late), 0.0) AS revenue,
       count(*) FILTER (late) AS late_events, coalesce(sum(price) FILTER (late), 0.0) AS late_revenue
FROM marked GROUP BY hour_start
"""
