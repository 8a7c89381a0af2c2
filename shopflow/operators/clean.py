"""Cleaning of raw events.

A raw event is kept when its price is a positive number, it carries a user id
and its time is a real calendar time.  Kept rows get 'unknown' for a missing
brand or category, the calendar parts of their UTC time, their top-level
category and their price band.  Repeated rows stay repeated: nothing is
deduplicated.  Everything is one narrow ``where`` + ``select``, so cleaning
fuses with the scan in one stage and never shuffles.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopflow.functions.columns import (
    calendar_parts,
    category_top,
    event_timestamp,
    price_bucket,
)
from shopflow.schema import UNKNOWN

REJECTION_REASONS = ("bad_price", "no_user", "bad_time", "kept")


def positive_price(c: str | Column = "price") -> Column:
    """True for a price above zero; null, NaN, zero and negative prices are false.

    ``NaN > 0`` is true in Spark SQL, hence the explicit NaN test.
    """
    p = F.col(c) if isinstance(c, str) else c
    return F.coalesce((p > F.lit(0.0)) & ~F.isnan(p), F.lit(False))


def filter_positive_price(events: DataFrame) -> DataFrame:
    """Keep events whose price is above zero; every other column is left as it is."""
    return events.where(positive_price("price"))


def drop_null_users(events: DataFrame) -> DataFrame:
    """Drop events without a user id."""
    return events.where(F.col("user_id").isNotNull())


def fill_unknown(events: DataFrame, columns: Sequence[str] = ("brand", "category_code")) -> DataFrame:
    """Replace a missing brand or category code by 'unknown'; other values stay as stored."""
    return events.withColumns({c: F.coalesce(F.col(c), F.lit(UNKNOWN)) for c in columns})


def parse_event_time(events: DataFrame) -> DataFrame:
    """One row per distinct event time text with its UTC instant and calendar parts.

    Invalid or missing text gives nulls in every derived column.
    """
    parts = calendar_parts("event_time")
    return (
        events.select("event_time")
        .distinct()
        .select(
            "event_time",
            event_timestamp("event_time").alias("event_ts"),
            *[v.alias(k) for k, v in parts.items()],
        )
    )


def rejection_reason() -> Column:
    """First cleaning rule a raw row fails: bad_price, no_user, bad_time, else kept."""
    return (
        F.when(~positive_price("price"), F.lit("bad_price"))
        .when(F.col("user_id").isNull(), F.lit("no_user"))
        .when(event_timestamp("event_time").isNull(), F.lit("bad_time"))
        .otherwise(F.lit("kept"))
    )


def keep_condition() -> Column:
    """The three cleaning rules together."""
    return positive_price("price") & F.col("user_id").isNotNull() & event_timestamp("event_time").isNotNull()


def derive_clean_columns(kept: DataFrame, source_col: str = "source_file") -> DataFrame:
    """Project kept raw rows onto the clean event columns."""
    t = F.col("event_time")
    return kept.select(
        F.col("product_id").cast("bigint").alias("product_id"),
        F.coalesce(F.col("brand"), F.lit(UNKNOWN)).alias("brand"),
        F.col("price").cast("double").alias("price"),
        F.col("user_id").cast("bigint").alias("user_id"),
        F.substring(t, 1, 4).cast("int").alias("year"),
        F.substring(t, 6, 2).cast("int").alias("month"),
        F.substring(t, 12, 2).cast("int").alias("hour"),
        F.weekday(F.to_date(F.substring(t, 1, 10))).alias("dow"),
        category_top("category_code").alias("category_top"),
        price_bucket("price").alias("price_bucket"),
        F.col(source_col).alias("source"),
    )


def clean_events(
    events: DataFrame,
    source_col: str = "source_file",
    event_types: Sequence[str] | None = None,
) -> DataFrame:
    """The cleaning step: filter bad rows, fill missing text, derive calendar, category and band.

    ``event_types`` optionally restricts the rows to some event types (for
    example only purchases); by default every event type counts.
    """
    kept = events.where(keep_condition())
    if event_types is not None:
        kept = kept.where(F.col("event_type").isin(list(event_types)))
    return derive_clean_columns(kept, source_col)


def rejected_row_counts(events: DataFrame) -> DataFrame:
    """Rows per cleaning outcome (bad_price, no_user, bad_time, kept), all four always present."""
    counts = events.select(rejection_reason().alias("reason")).groupBy("reason").count()
    spark = events.sparkSession
    domain = spark.createDataFrame([(r, i) for i, r in enumerate(REJECTION_REASONS)], "reason string, ord int")
    return (
        domain.join(F.broadcast(counts), "reason", "left")
        .select("reason", F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("rows"), "ord")
        .orderBy("ord")
        .drop("ord")
    )


# Reference SQL (DuckDB) for the clean rows of the raw table ``shop_events``.
CLEAN_EVENTS_SQL = r"""
SELECT product_id,
       coalesce(brand, 'unknown') AS brand,
       price,
       user_id,
       CAST(substr(event_time, 1, 4) AS INTEGER) AS year,
       CAST(substr(event_time, 6, 2) AS INTEGER) AS month,
       CAST(substr(event_time, 12, 2) AS INTEGER) AS hour,
       CAST(isodow(CAST(substr(event_time, 1, 10) AS DATE)) - 1 AS INTEGER) AS dow,
       coalesce(split_part(category_code, '.', 1), 'unknown') AS category_top,
       CASE WHEN price <= 50 THEN 'low' WHEN price <= 300 THEN 'mid' ELSE 'high' END AS price_bucket,
       source_file AS source
FROM shop_events
WHERE price > 0 AND NOT isnan(price) AND user_id IS NOT NULL
  AND regexp_full_match(event_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}( UTC)?')
  AND try_strptime(substr(event_time, 1, 19), '%Y-%m-%d %H:%M:%S') IS NOT NULL
"""

FILTER_POSITIVE_PRICE_SQL = "SELECT * FROM shop_events WHERE price > 0 AND NOT isnan(price)"

DROP_NULL_USERS_SQL = "SELECT * FROM shop_events WHERE user_id IS NOT NULL"

FILL_UNKNOWN_SQL = """
SELECT event_time, event_type, product_id, category_id,
       coalesce(category_code, 'unknown') AS category_code,
       coalesce(brand, 'unknown') AS brand,
       price, user_id, user_session, source_file
FROM shop_events
"""

PARSE_EVENT_TIME_SQL = r"""
WITH t AS (
  SELECT DISTINCT event_time,
         CASE WHEN regexp_full_match(event_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}( UTC)?')
              THEN try_strptime(substr(event_time, 1, 19), '%Y-%m-%d %H:%M:%S') END AS ts
  FROM shop_events
)
SELECT event_time,
       ts AS event_ts,
       CAST(year(ts) AS INTEGER) AS year,
       CAST(month(ts) AS INTEGER) AS month,
       CAST(hour(ts) AS INTEGER) AS hour,
       CAST(isodow(ts) - 1 AS INTEGER) AS dow
FROM t
"""

REJECTED_ROW_COUNTS_SQL = r"""
WITH r AS (
  SELECT CASE
           WHEN NOT coalesce(price > 0 AND NOT isnan(price), false) THEN 'bad_price'
           WHEN user_id IS NULL THEN 'no_user'
           WHEN NOT coalesce(regexp_full_match(event_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}( UTC)?'), false)
                OR try_strptime(substr(event_time, 1, 19), '%Y-%m-%d %H:%M:%S') IS NULL THEN 'bad_time'
           ELSE 'kept' END AS reason
  FROM shop_events
), d(reason) AS (VALUES ('bad_price'), ('no_user'), ('bad_time'), ('kept'))
SELECT d.reason, CAST(count(r.reason) AS BIGINT) AS rows
FROM d LEFT JOIN r ON d.reason = r.reason
GROUP BY d.reason
"""
