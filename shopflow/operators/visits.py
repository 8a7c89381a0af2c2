"""Visits of shoppers, told apart by pauses in their activity."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopflow.functions.columns import event_timestamp, money
from shopflow.operators.clean import CLEAN_EVENTS_SQL, keep_condition

PAUSE_SECONDS = 1800


def user_visits(events: DataFrame, pause_seconds: int = PAUSE_SECONDS) -> DataFrame:
    """One row per visit: a user's clean events without a pause of over ``pause_seconds`` between them.

    Returns ``user_id``, ``visit_start``, ``visit_end``, ``events``,
    ``products`` (different ones), ``purchases`` and ``spend``.

    Events within one slot of ``pause_seconds`` on the clock always belong to one
    visit, so events are first summed up by user, slot and product. Only slots
    are then put in order, of which even a user who is never idle has few.
    """
    second = F.unix_timestamp(event_timestamp("event_time"))
    bought = F.coalesce(F.col("event_type") == "purchase", F.lit(False))
    kept = events.where(keep_condition()).select(
        "user_id", "product_id", second.alias("second"), bought.alias("bought"), F.when(bought, money("price")).alias("price")
    )
    sums = {"events": F.sum("events"), "purchases": F.sum("purchases"), "spend": F.sum("spend"), "first": F.min("first"), "last": F.max("last")}
    by_product = kept.groupBy("user_id", F.floor(F.col("second") / pause_seconds).alias("slot"), "product_id").agg(
        F.count("*").alias("events"),
        F.count_if("bought").alias("purchases"),
        F.sum("price").alias("spend"),
        F.min("second").alias("first"),
        F.max("second").alias("last"),
    )
    slots = by_product.groupBy("user_id", "slot").agg(F.min("first").alias("slot_first"), F.max("last").alias("slot_last"))
    in_order = Window.partitionBy("user_id").orderBy("slot")
    before = F.lag("slot_last").over(in_order)
    starts = F.when(before.isNull() | (F.col("slot_first") - before > pause_seconds), F.col("slot_first"))
    visits = slots.withColumn("starts", starts).select(
        "user_id", "slot", F.last("starts", ignorenulls=True).over(in_order).alias("visit")
    )
    products = by_product.join(visits, ["user_id", "slot"]).groupBy("user_id", "visit", "product_id")
    whole = products.agg(*[c.alias(n) for n, c in sums.items()]).groupBy("user_id", "visit")
    found = whole.agg(F.count("*").alias("products"), *[c.alias(n) for n, c in sums.items()])
    return found.select(
        "user_id",
        F.timestamp_seconds("first").alias("visit_start"),
        F.timestamp_seconds("last").alias("visit_end"),
        "events",
        "products",
        "purchases",
        F.coalesce(F.col("spend").cast("double"), F.lit(0.0)).alias("spend"),
    )


# Reference SQL (DuckDB) over ``shop_events``.
USER_VISITS_SQL = f"""
WITH clean AS ({CLEAN_EVENTS_SQL.replace("SELECT product_id,", "SELECT CAST(substr(event_time, 1, 19) AS TIMESTAMP) AS ts, event_type, product_id,")}),
marked AS (
  SELECT *, coalesce(ts - lag(ts) OVER (PARTITION BY user_id ORDER BY ts) > INTERVAL {PAUSE_SECONDS} SECOND, true) AS starts FROM clean
),
numbered AS (SELECT *, sum(starts::int) OVER (PARTITION BY user_id ORDER BY ts ROWS UNBOUNDED PRECEDING) AS visit FROM marked)
SELECT user_id, min(ts) AS visit_start, max(ts) AS visit_end, count(*) AS events, count(DISTINCT product_id) AS products,
       count(*) FILTER (event_type = 'purchase') AS purchases, coalesce(sum(price) FILTER (event_type = 'purchase'), 0.0) AS spend
FROM numbered GROUP BY user_id, visit
"""
