"""What shoppers had in the same session: carts left behind, and products seen together."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopflow.functions.columns import event_timestamp
from shopflow.operators.clean import CLEAN_EVENTS_SQL, keep_condition
from shopflow.session import materialize

TOGETHER = 10
# Sessions with more products than this are compared by groups of products, not product by product.
LONG_SESSION = 200


def abandoned_carts(events: DataFrame) -> DataFrame:
    """Products put in the cart and then neither removed nor bought in the same session.

    One row per user, session and product with ``cart_time``, when it was last
    put in the cart, and ``price``, the highest one shown then. Removing or buying
    it at that very second counts as later. One aggregation, which also leaves
    only one row of a session's repeated events before the shuffle.
    """
    time = event_timestamp("event_time")
    kind = F.col("event_type")
    items = (
        events.where(keep_condition() & F.col("user_session").isNotNull() & kind.isin("cart", "purchase", "remove_from_cart"))
        .groupBy("user_id", "user_session", "product_id")
        .agg(
            F.max(F.when(kind == "cart", F.struct(time.alias("time"), "price"))).alias("cart"),
            F.max(F.when(kind != "cart", time)).alias("settled"),
        )
    )
    left = F.col("cart").isNotNull() & (F.col("settled").isNull() | (F.col("settled") < F.col("cart.time")))
    return items.where(left).select(
        "user_id", "user_session", "product_id", F.col("cart.time").alias("cart_time"), F.col("cart.price").alias("price")
    )


def _first_rows(df: DataFrame, group: str, order: list, k: int) -> DataFrame:
    """The first ``k`` rows of each group, with their ``rank`` from 1."""
    rank = F.row_number().over(Window.partitionBy(group).orderBy(*order))
    return df.withColumn("rank", rank).where(F.col("rank") <= k)


def _pairs_in_short_sessions(baskets: DataFrame) -> DataFrame:
    """``product_id, other_id, sessions`` of every two products that meet, both ways round."""
    products = baskets.groupBy("user_session").agg(F.array_sort(F.collect_list("product_id")).alias("products"))
    firsts = products.select("products", F.posexplode("products").alias("place", "a"))
    pairs = firsts.select("a", F.explode(F.expr("slice(products, place + 2, size(products))")).alias("b"))
    counted = pairs.groupBy("a", "b").agg(F.count("*").alias("sessions"))
    both = [F.struct(F.col(x).alias("product_id"), F.col(y).alias("other_id")) for x, y in ("ab", "ba")]
    return counted.select(F.inline(F.array(*both)), "sessions")


def _with_long_sessions(short: DataFrame, baskets: DataFrame, k: int) -> DataFrame:
    """The pairs of short sessions with the long ones counted too, and the best pairs that only long ones have.

    Products that were in exactly the same long sessions form a group. All pairs
    between two groups share the same number of long sessions, so only groups are
    compared, and of each group only the ``k + 1`` smallest ids can be
    listed for a product that has met none of its members elsewhere.
    """
    numbers = materialize(baskets.select("user_session").distinct().withColumn("session", F.monotonically_increasing_id()))
    of_product = baskets.join(numbers, "user_session").groupBy("product_id").agg(F.array_sort(F.collect_list("session")).alias("in"))
    groups = materialize(of_product.select("in").distinct().withColumn("group", F.monotonically_increasing_id()))
    members = materialize(of_product.join(groups, "in").select("product_id", "group"))
    present = groups.select("group", F.explode("in").alias("session"))
    other_groups = present.withColumnRenamed("group", "other_group")
    shared = materialize(present.join(other_groups, "session").groupBy("group", "other_group").agg(F.count("*").alias("shared")))
    smallest = _first_rows(members, "group", ["product_id"], k + 1).select(
        F.col("group").alias("other_group"), F.col("product_id").alias("other_id")
    )
    listed = _first_rows(shared.join(smallest, "other_group"), "group", [F.desc("shared"), "other_id"], k + 1)
    only_long = members.join(listed, "group").where(F.col("product_id") != F.col("other_id"))
    others = members.select(F.col("product_id").alias("other_id"), F.col("group").alias("other_group"))
    counted = short.join(members, "product_id", "left").join(others, "other_id", "left").join(shared, ["group", "other_group"], "left")
    total = (F.col("sessions") + F.coalesce("shared", F.lit(0))).alias("sessions")
    pairs = counted.select("product_id", "other_id", total).unionByName(
        only_long.select("product_id", "other_id", F.col("shared").alias("sessions"))
    )
    return pairs.groupBy("product_id", "other_id").agg(F.max("sessions").alias("sessions"))


def viewed_together(events: DataFrame, k: int = TOGETHER, long_session: int = LONG_SESSION) -> DataFrame:
    """For every product, the ``k`` others that occur in most of its sessions, ties to the smaller id.

    Returns ``product_id``, ``rank`` (from 1), ``other_id`` and ``sessions``, the exact
    number of sessions with both. Products always alone in their sessions have no rows.
    A session of any length counts: those with more than ``long_session``
    products, such as a crawler's, are never written out as pairs of products.
    """
    kept = events.where(keep_condition() & F.col("user_session").isNotNull())
    baskets = materialize(kept.select("user_session", "product_id").distinct())
    long = materialize(baskets.groupBy("user_session").count().where(F.col("count") > long_session).select("user_session"))
    if long.isEmpty():
        pairs = _pairs_in_short_sessions(baskets)
    else:
        short = _pairs_in_short_sessions(baskets.join(long, "user_session", "left_anti"))
        pairs = _with_long_sessions(short, baskets.join(long, "user_session", "left_semi"), k)
    best = _first_rows(pairs, "product_id", [F.desc("sessions"), "other_id"], k)
    return best.select("product_id", "rank", "other_id", "sessions")


# Reference SQL (DuckDB) over ``shop_events``.
_SESSION_EVENTS_SQL = CLEAN_EVENTS_SQL.replace(
    "SELECT product_id,", "SELECT CAST(substr(event_time, 1, 19) AS TIMESTAMP) AS ts, event_type, user_session, product_id,"
)

ABANDONED_CARTS_SQL = f"""
WITH clean AS ({_SESSION_EVENTS_SQL} AND user_session IS NOT NULL),
carts AS (
  SELECT user_id, user_session, product_id, ts AS cart_time, price FROM clean WHERE event_type = 'cart'
  QUALIFY row_number() OVER (PARTITION BY user_id, user_session, product_id ORDER BY ts DESC, price DESC) = 1
)
SELECT * FROM carts c WHERE NOT EXISTS (
  SELECT 1 FROM clean e WHERE e.user_id = c.user_id AND e.user_session = c.user_session AND e.product_id = c.product_id
    AND e.event_type IN ('purchase', 'remove_from_cart') AND e.ts >= c.cart_time
)
"""

VIEWED_TOGETHER_SQL = f"""
WITH b AS (SELECT DISTINCT user_session, product_id FROM ({_SESSION_EVENTS_SQL}) WHERE user_session IS NOT NULL),
pairs AS (
  SELECT x.product_id, y.product_id AS other_id, count(*) AS sessions
  FROM b x JOIN b y ON x.user_session = y.user_session AND x.product_id <> y.product_id GROUP BY ALL
)
SELECT product_id, CAST(row_number() OVER (PARTITION BY product_id ORDER BY sessions DESC, other_id) AS INTEGER) AS rank, other_id, sessions
FROM pairs QUALIFY rank <= {TOGETHER}
"""
