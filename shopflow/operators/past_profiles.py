"""What was known about a shopper before the month of each event.

Models trained on events must not see a profile that already contains those
events or later ones. A user has one version of the profile for every month with
clean events, over all events up to the end of that month. An event gets the
version before that of its own month, so both meet by an equal user and month,
without comparing times.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopflow.functions.columns import event_timestamp, round_half_up
from shopflow.operators.clean import CLEAN_EVENTS_SQL, derive_clean_columns, keep_condition
from shopflow.operators.features import user_feature_counts
from shopflow.session import materialize

PROFILE_COLUMNS = (
    "frequency",
    "total_spend",
    "avg_price",
    "std_price",
    "entropy_cat",
    "brand_loyalty",
    "weekend_ratio",
    "peak_hour",
)
_ROUNDED = PROFILE_COLUMNS[1:-1]


def _weight(n: Column) -> Column:
    """``n log2 n``, whose sum over a user's categories gives their entropy."""
    return F.when(n > 0, n * F.log2(n)).otherwise(0.0)


def _monthly_changes(clean: DataFrame) -> DataFrame:
    """Per user and month (``place``), what its events add to the user's totals and leading counts.

    Counts of a brand, category or hour only grow, so the leading ones up to a
    month are the greatest of those reached in any month so far.
    """
    counts = user_feature_counts(clean.withColumn("place", F.col("year") * 12 + F.col("month")), ("user_id", "place"))
    values = ["category_top", "brand", "hour"]
    # One shuffle by user serves every step from here on; a user has few counts, however many events.
    counts = counts.where(F.col("price_bucket").isNull()).repartition("user_id")
    so_far = Window.partitionBy("user_id", *values).orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    counts = counts.withColumn("reached", F.sum("n").over(so_far))
    n, reached = F.col("n"), F.col("reached")
    whole = F.coalesce(*[F.col(v).cast("string") for v in values]).isNull()
    return counts.groupBy("user_id", "place").agg(
        F.max(F.when(whole, n)).alias("n"),
        F.max(F.when(whole, F.col("spend"))).alias("spend"),
        F.max(F.when(whole, F.coalesce("sd", F.lit(0.0)))).alias("sd"),
        F.max(F.when(whole, F.col("weekend"))).alias("weekend"),
        F.sum(F.when(F.col("category_top").isNotNull(), _weight(reached) - _weight(reached - n))).alias("weight"),
        F.max(F.when(F.col("brand").isNotNull(), reached)).alias("brand_events"),
        F.max(F.when(F.col("hour").isNotNull(), F.struct(reached.alias("events"), (-F.col("hour")).alias("earliest")))).alias("peak"),
    )


def profile_versions(clean: DataFrame) -> DataFrame:
    """Every version of every user's profile: ``user_id``, ``place`` (months since year 0) and ``PROFILE_COLUMNS``."""
    so_far = Window.partitionBy("user_id").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    months = _monthly_changes(clean).withColumns(
        {"frequency": F.sum("n").over(so_far), "total": F.sum("spend").over(so_far)}
    )
    earlier = F.col("frequency") - F.col("n")
    shift = F.col("spend").cast("double") / F.col("n") - (F.col("total") - F.col("spend")).cast("double") / earlier
    # Squared deviations of a union: those of both parts, and what the distance of their means adds.
    between = F.when(earlier > 0, F.col("n") * earlier / F.col("frequency") * shift * shift).otherwise(0.0)
    months = months.withColumn("squares", F.col("sd") * F.col("sd") * (F.col("n") - 1) + between)
    frequency = F.col("frequency")
    versions = months.select(
        "user_id",
        "place",
        "frequency",
        F.col("total").cast("double").alias("total_spend"),
        (F.col("total").cast("double") / frequency).alias("avg_price"),
        F.when(frequency > 1, F.sqrt(F.sum("squares").over(so_far) / (frequency - 1))).otherwise(0.0).alias("std_price"),
        (F.log2(frequency) - F.sum("weight").over(so_far) / frequency).alias("entropy_cat"),
        (F.max("brand_events").over(so_far) / frequency).alias("brand_loyalty"),
        (F.sum("weekend").over(so_far) / frequency).alias("weekend_ratio"),
        (-F.max("peak").over(so_far)["earliest"]).cast("int").alias("peak_hour"),
    )
    return versions.withColumns({c: round_half_up(c, 4) for c in _ROUNDED})


def events_with_past_profile(events: DataFrame) -> DataFrame:
    """Every clean row of the raw ``events`` with the user's profile as known before the month of the event.

    ``profile_year`` and ``profile_month`` name the last month in that profile,
    which may be long past. They and the profile are null for a user's first month.

    The versions are stored before the join, so that both of its sides are plain
    shuffles and Spark can divide the events of a very active account among tasks.
    """
    kept = events.where(keep_condition())
    in_order = Window.partitionBy("user_id").orderBy("place")
    known = F.lag(F.struct("place", *PROFILE_COLUMNS)).over(in_order).alias("known")
    before = materialize(profile_versions(derive_clean_columns(kept)).select("user_id", "place", known))
    time = F.col("event_time")
    place = F.substring(time, 1, 4).cast("int") * 12 + F.substring(time, 6, 2).cast("int")
    rows = kept.select(
        event_timestamp("event_time").alias("event_time"), "event_type", "product_id", "price", "user_id", place.alias("place")
    )
    last = F.col("known.place") - 1
    return rows.join(before, ["user_id", "place"]).select(
        "event_time",
        "event_type",
        "product_id",
        "price",
        "user_id",
        F.floor(last / 12).cast("int").alias("profile_year"),
        (last % 12 + 1).cast("int").alias("profile_month"),
        *[F.col(f"known.{c}").alias(c) for c in PROFILE_COLUMNS],
    )


# Reference SQL (DuckDB) over ``shop_events``: every version computed anew from all events up to its month.
EVENTS_WITH_PAST_PROFILE_SQL = f"""
WITH clean AS (
  SELECT *, year * 12 + month AS place
  FROM ({CLEAN_EVENTS_SQL.replace("SELECT product_id,", "SELECT CAST(substr(event_time, 1, 19) AS TIMESTAMP) AS event_time, event_type, product_id,")})
),
versions AS (SELECT DISTINCT user_id, place AS version FROM clean),
known AS (SELECT version, c.* FROM versions v JOIN clean c ON c.user_id = v.user_id AND c.place <= v.version),
base AS (
  SELECT user_id, version, count(*) AS frequency, CAST(sum(CAST(price AS DECIMAL(18,6))) AS DOUBLE) AS total_spend,
         coalesce(stddev_samp(price), 0.0) AS std_price, count(*) FILTER (dow >= 5) / count(*) AS weekend_ratio
  FROM known GROUP BY ALL
),
categories AS (
  SELECT user_id, version, sum(-p * log2(p)) AS entropy_cat FROM (
    SELECT user_id, version, count(*) / sum(count(*)) OVER (PARTITION BY user_id, version) AS p
    FROM known GROUP BY user_id, version, category_top
  ) GROUP BY ALL
),
brands AS (
  SELECT user_id, version, max(n) AS brand_events
  FROM (SELECT user_id, version, brand, count(*) AS n FROM known GROUP BY ALL) GROUP BY ALL
),
hours AS (
  SELECT user_id, version, first(hour ORDER BY n DESC, hour) AS peak_hour
  FROM (SELECT user_id, version, hour, count(*) AS n FROM known GROUP BY ALL) GROUP BY ALL
),
profiles AS (
  SELECT * FROM base JOIN categories USING (user_id, version) JOIN brands USING (user_id, version) JOIN hours USING (user_id, version)
)
SELECT c.event_time, c.event_type, c.product_id, c.price, c.user_id,
       CAST((p.version - 1) // 12 AS INTEGER) AS profile_year, CAST((p.version - 1) % 12 + 1 AS INTEGER) AS profile_month,
       p.frequency,
       floor(p.total_spend * 10000 + 0.5) / 10000 AS total_spend,
       floor(p.total_spend / p.frequency * 10000 + 0.5) / 10000 AS avg_price,
       floor(p.std_price * 10000 + 0.5) / 10000 AS std_price,
       floor(p.entropy_cat * 10000 + 0.5) / 10000 AS entropy_cat,
       floor(p.brand_events / p.frequency * 10000 + 0.5) / 10000 AS brand_loyalty,
       floor(p.weekend_ratio * 10000 + 0.5) / 10000 AS weekend_ratio,
       p.peak_hour
FROM clean c ASOF LEFT JOIN profiles p ON c.user_id = p.user_id AND c.place > p.version
"""
