"""Small summaries of every export, saved once and combined for any choice of exports.

A new export adds its summary without events of earlier ones being read, and one
that is delivered again replaces its own. The order of deliveries does not matter.

* ``brand_users``: sketches of the users of every brand and month, whose unions
  and intersections count shoppers that come back;
* ``product_counts``: the products that matter in their category, with what the
  others can have at most;
* ``price_sketches``: sketches of the prices of every category.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.operators.clean import clean_events
from shopflow.session import materialize
from shopflow.sources.parquet_store import empty_sources

# Sets of up to 2^15 users are counted exactly; larger ones with a standard error of 0.6%.
USERS_LOG_SIZE = 15
# Ranks of prices are right to about 0.3% of their number.
PRICE_SKETCH_SIZE = 1000
PRICE_LEVELS = {"p05": 0.05, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95}
# Products below this part of their category's events in an export are left out of its summary.
LEAST_PART = 1000
# Products with at least this part of all events of their category are reported.
POPULAR_PART = 100


def brand_users(clean: DataFrame) -> DataFrame:
    """Per source and month, a sketch of the users of each brand and one of all users."""
    month = [F.col("source"), F.col("year"), F.col("month")]
    grouped = clean.groupingSets([[*month, F.col("brand")], month], *month, F.col("brand"))
    users = F.theta_sketch_agg("user_id", USERS_LOG_SIZE).alias("users")
    found = grouped.agg(F.grouping("brand").alias("all"), users)
    scope = F.when(F.col("all") == 1, "all").otherwise("brand").alias("scope")
    return found.select(scope, F.coalesce("brand", F.lit("")).alias("brand"), "year", "month", "users", "source")


def retention(summaries: DataFrame) -> DataFrame:
    """Users of every brand and month, and how many of them came back in the next calendar month."""
    merged = summaries.groupBy("scope", "brand", "year", "month").agg(F.theta_union_agg("users", USERS_LOG_SIZE).alias("sketch"))
    merged = materialize(merged.withColumn("place", F.col("year") * 12 + F.col("month")))
    following = merged.select("scope", "brand", (F.col("place") - 1).alias("place"), F.col("sketch").alias("next"))
    users = F.theta_sketch_estimate("sketch")
    both = F.when(F.col("next").isNotNull(), F.theta_sketch_estimate(F.theta_intersection("sketch", "next"))).otherwise(0)
    return merged.join(following, ["scope", "brand", "place"], "left").select(
        "scope", "brand", "year", "month", users.alias("users"), F.least(users, both).cast("long").alias("returned")
    )


def product_counts(clean: DataFrame) -> DataFrame:
    """Per source and category, the events of its larger products, and in a row without ``missed`` limit those of all.

    ``missed`` is the most events that a product left out can have, so at most
    ``LEAST_PART`` products are stored, however many there are.
    """
    category = ["source", "category_top"]
    totals = clean.groupBy(*category).agg(F.count("*").alias("total"))
    totals = materialize(totals.withColumn("missed", F.floor(F.col("total") / LEAST_PART)))
    counts = clean.groupBy(*category, "product_id").agg(F.count("*").alias("events"))
    larger = counts.join(totals.drop("total"), category).where(F.col("events") > F.col("missed")).withColumn("whole", F.lit(False))
    every = totals.select(*category, F.lit(None).cast("long").alias("product_id"), F.col("total").alias("events"), "missed", F.lit(True).alias("whole"))
    return larger.unionByName(every).select("category_top", "product_id", "events", "missed", "whole", "source")


def popular(summaries: DataFrame) -> DataFrame:
    """Products that may have at least a hundredth of their category's events, with bounds on their number."""
    categories = summaries.where("whole").groupBy("category_top").agg(
        F.sum("events").alias("category_events"), F.sum("missed").alias("all_missed")
    )
    products = summaries.where(~F.col("whole")).groupBy("category_top", "product_id").agg(
        F.sum("events").alias("at_least"), F.sum("missed").alias("not_missed")
    )
    at_most = F.col("at_least") + F.col("all_missed") - F.col("not_missed")
    found = products.join(categories, "category_top").select("category_top", "product_id", "category_events", "at_least", at_most.alias("at_most"))
    return found.where(F.col("at_most") * POPULAR_PART >= F.col("category_events"))


def price_sketches(clean: DataFrame) -> DataFrame:
    """Per source and category, the number of events and a sketch of their prices."""
    prices = F.kll_sketch_agg_double("price", PRICE_SKETCH_SIZE).alias("prices")
    return clean.groupBy("source", "category_top").agg(F.count("*").alias("events"), prices).select("category_top", "events", "prices", "source")


def price_levels(summaries: DataFrame) -> DataFrame:
    """Typical and extreme prices of every category, each one that occurs."""
    merged = summaries.groupBy("category_top").agg(F.sum("events").alias("events"), F.kll_merge_agg_double("prices").alias("prices"))
    levels = [F.kll_sketch_get_quantile_double("prices", F.lit(q)).alias(name) for name, q in PRICE_LEVELS.items()]
    return merged.select("category_top", "events", *levels)


def save_summaries(events: DataFrame, summarize: Callable[[DataFrame], DataFrame], path: str) -> None:
    """Put the summaries of the exports in ``events`` (raw) in the place of those stored before for the same exports."""
    summaries = materialize(summarize(clean_events(events)))
    summaries.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("source").parquet(path)
    delivered = events.select(F.col("source_file").alias("source")).distinct()
    emptied = delivered.join(summaries.select("source").distinct(), "source", "left_anti")
    # One name per export that has lost all its clean events.
    empty_sources(events.sparkSession, path, [r["source"] for r in emptied.collect()], summaries.schema)


def read_summaries(spark: SparkSession, path: str, sources: Sequence[str] | None = None) -> DataFrame:
    """The saved summaries, of all exports or of the named ones."""
    saved = spark.read.parquet(path)
    return saved if sources is None else saved.where(F.col("source").isin(list(sources)))
