"""Global sales metrics over clean events.

Single metrics are plain hash aggregates (partial aggregation on the map side,
so a hot brand or hour never lands whole in one task).  ``metric_groups``
computes every grouping of the metrics document from one scan with
``GROUPING SETS``; it can also give the distinct users and products as the
sizes of two extra grouping sets, though the document counts them with a
narrow two-column distinct aggregation instead.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopflow.functions.columns import money_sum, period_label, round_half_up
from shopflow.operators.clean import CLEAN_EVENTS_SQL
from shopflow.schema import PRICE_BUCKETS, TOP_BRANDS_K, TOP_CATEGORIES_K

# Grouping columns of metric_groups and the grouping sets built from them.
GROUP_COLUMNS = ("brand", "category_top", "hour", "year", "month", "price_bucket", "user_id", "product_id")
GROUPINGS = {
    "total": (),
    "brand": ("brand",),
    "category_top": ("category_top",),
    "hour": ("hour",),
    "month": ("year", "month"),
    "price_bucket": ("price_bucket",),
    "user": ("user_id",),
    "product": ("product_id",),
}


def grouping_id_of(grouping: str) -> int:
    """Value of ``grouping_id()`` for a named grouping set of ``metric_groups``."""
    members = GROUPINGS[grouping]
    n = len(GROUP_COLUMNS)
    return sum(1 << (n - 1 - i) for i, c in enumerate(GROUP_COLUMNS) if c not in members)


def _as_double(c: Column) -> Column:
    return c.cast("double")


def filter_brand_bucket(clean: DataFrame, brand: str | None = None, bucket: str | None = None) -> DataFrame:
    """Restrict clean events to one brand and/or one price band; a missing selector keeps all."""
    out = clean
    if brand is not None:
        out = out.where(F.col("brand") == F.lit(brand))
    if bucket is not None:
        out = out.where(F.col("price_bucket") == F.lit(bucket))
    return out


def event_totals(clean: DataFrame) -> DataFrame:
    """Number of clean events and their revenue, rounded to cents (halves up)."""
    return clean.agg(
        F.count(F.lit(1)).alias("total_events"),
        F.coalesce(F.round(money_sum(), 2).cast("double"), F.lit(0.0)).alias("total_revenue"),
    )


def distinct_counts(clean: DataFrame) -> DataFrame:
    """Exact numbers of distinct users and products."""
    return clean.agg(
        F.count_distinct("user_id").alias("unique_users"),
        F.count_distinct("product_id").alias("unique_products"),
    )


def kpi_summary(clean: DataFrame) -> DataFrame:
    """Events, revenue, distinct users, distinct products and revenue per distinct user."""
    base = clean.agg(
        F.count(F.lit(1)).alias("total_events"),
        F.coalesce(F.round(money_sum(), 2).cast("double"), F.lit(0.0)).alias("total_revenue"),
        F.count_distinct("user_id").alias("unique_users"),
        F.count_distinct("product_id").alias("unique_products"),
    )
    per_user = F.coalesce(
        round_half_up(F.try_divide(F.col("total_revenue"), F.col("unique_users").cast("double")), 2),
        F.lit(0.0),
    )
    return base.withColumn("revenue_per_user", per_user)


def brand_bucket_headline(clean: DataFrame, brand: str | None = None, bucket: str | None = None) -> DataFrame:
    """Events, revenue and distinct users of the clean events of one brand and price band."""
    return filter_brand_bucket(clean, brand, bucket).agg(
        F.count(F.lit(1)).alias("total_events"),
        F.coalesce(F.round(money_sum(), 2).cast("double"), F.lit(0.0)).alias("total_revenue"),
        F.count_distinct("user_id").alias("unique_users"),
    )


def revenue_by_brand(clean: DataFrame) -> DataFrame:
    """Unrounded revenue per brand ('unknown' included)."""
    return clean.groupBy("brand").agg(_as_double(money_sum()).alias("revenue"))


def count_by_category(clean: DataFrame) -> DataFrame:
    """Number of clean events per top-level category."""
    return clean.groupBy("category_top").agg(F.count(F.lit(1)).alias("count"))


def top_k(df: DataFrame, key: str, value: str, k: int) -> DataFrame:
    """The ``k`` rows with the largest ``value``, ties to the smallest ``key``, ranked from 1.

    Planned as a take-ordered (per-partition top-k, then a merge of at most
    ``k`` rows per partition), so no task sees more than ``k`` rows per input
    partition; the rank is numbered over the at most ``k`` survivors.
    """
    order = [F.desc(value), F.asc(key)]
    top = df.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), key, value)


def top_brands(clean: DataFrame, k: int = TOP_BRANDS_K) -> DataFrame:
    """The ``k`` brands with most revenue, ranked."""
    return top_k(revenue_by_brand(clean), "brand", "revenue", k)


def top_categories(clean: DataFrame, k: int = TOP_CATEGORIES_K) -> DataFrame:
    """The ``k`` top-level categories with most events, ranked."""
    return top_k(count_by_category(clean), "category_top", "count", k)


def _hour_domain(spark) -> DataFrame:
    return spark.range(24).select(F.col("id").cast("int").alias("hour"))


def hourly_stats(clean: DataFrame) -> DataFrame:
    """Events, revenue and mean price for each of the 24 UTC hours; empty hours give zeros."""
    agg = clean.groupBy("hour").agg(F.count(F.lit(1)).alias("n"), money_sum().alias("s"))
    # The hour domain has 24 rows by definition, so broadcasting it is bounded.
    return (
        F.broadcast(_hour_domain(clean.sparkSession))
        .join(agg, "hour", "left")
        .select(
            "hour",
            F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("count"),
            F.coalesce(_as_double(F.col("s")), F.lit(0.0)).alias("sum"),
            F.coalesce(_as_double(F.col("s")) / F.col("n"), F.lit(0.0)).alias("mean"),
        )
        .orderBy("hour")
    )


def monthly_stats(clean: DataFrame) -> DataFrame:
    """Events, revenue and mean price per calendar month that occurs, in calendar order."""
    return (
        clean.groupBy("year", "month")
        .agg(F.count(F.lit(1)).alias("count"), _as_double(money_sum()).alias("sum"))
        .withColumn("mean", F.col("sum") / F.col("count"))
        .orderBy("year", "month")
    )


def monthly_trend(clean: DataFrame) -> DataFrame:
    """Monthly revenue series labelled ``YYYY-MM``."""
    return monthly_stats(clean).select(
        period_label("year", "month").alias("period"),
        F.col("count").alias("events"),
        F.col("sum").alias("revenue"),
        F.col("mean").alias("mean_price"),
    )


def _bucket_domain(spark) -> DataFrame:
    return spark.createDataFrame([(b, i) for i, b in enumerate(PRICE_BUCKETS)], "price_bucket string, ord int")


def price_bucket_stats(clean: DataFrame) -> DataFrame:
    """Count, mean, population std, min and max of price per band (4 places); always three rows."""
    agg = clean.groupBy("price_bucket").agg(
        F.count(F.lit(1)).alias("n"),
        money_sum().alias("s"),
        F.stddev_pop("price").alias("sd"),
        F.min("price").alias("lo"),
        F.max("price").alias("hi"),
    )
    # Three bands by definition: the domain is a fixed, tiny table.
    return (
        F.broadcast(_bucket_domain(clean.sparkSession))
        .join(agg, "price_bucket", "left")
        .select(
            "price_bucket",
            F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("count"),
            F.coalesce(round_half_up(_as_double(F.col("s")) / F.col("n"), 4), F.lit(0.0)).alias("mean"),
            F.coalesce(round_half_up(F.col("sd"), 4), F.lit(0.0)).alias("std"),
            F.coalesce(round_half_up(F.col("lo"), 4), F.lit(0.0)).alias("min"),
            F.coalesce(round_half_up(F.col("hi"), 4), F.lit(0.0)).alias("max"),
            "ord",
        )
        .orderBy("ord")
        .drop("ord")
    )


def metric_groups(clean: DataFrame, with_ids: bool = True) -> DataFrame:
    """Every grouping of the metrics in one pass: ``GROUPING SETS`` over the clean events.

    One row per group with ``gid`` (see ``grouping_id_of``), the grouping keys
    (null outside the group's set), ``n``, the exact decimal sum ``s`` and the
    price moments used by the band statistics.  The ``user`` and ``product``
    sets give one row per distinct id, so counting their rows gives exact
    distinct counts without a separate distinct aggregation.
    """
    names = [g for g in GROUPINGS if with_ids or g not in ("user", "product")]
    sets = [[F.col(c) for c in GROUPINGS[g]] for g in names]
    return clean.groupingSets(sets, *[F.col(c) for c in GROUP_COLUMNS]).agg(
        F.grouping_id().alias("gid"),
        F.count(F.lit(1)).alias("n"),
        money_sum().alias("s"),
        F.stddev_pop("price").alias("sd"),
        F.min("price").alias("lo"),
        F.max("price").alias("hi"),
    )


def metrics_single_pass(clean: DataFrame) -> DataFrame:
    """All global groupings (total, brand, category, hour, month, band) from one pass.

    Columns ``grouping, key, count, sum``; hours and bands are always complete
    (24 and 3 rows), months appear only when they have events.
    """
    spark = clean.sparkSession
    g = metric_groups(clean, with_ids=False)
    key = (
        F.when(F.col("gid") == grouping_id_of("brand"), F.col("brand"))
        .when(F.col("gid") == grouping_id_of("category_top"), F.col("category_top"))
        .when(F.col("gid") == grouping_id_of("hour"), F.col("hour").cast("string"))
        .when(F.col("gid") == grouping_id_of("month"), period_label("year", "month"))
        .when(F.col("gid") == grouping_id_of("price_bucket"), F.col("price_bucket"))
    )
    name = F.lit(None).cast("string")
    for gname in ("total", "brand", "category_top", "hour", "month", "price_bucket"):
        name = F.when(F.col("gid") == grouping_id_of(gname), F.lit(gname)).otherwise(name)
    observed = g.select(
        name.alias("grouping"), key.alias("key"), F.col("n").alias("count"), F.col("s").alias("s")
    )
    # The total, empty hours and bands: 1 + 24 + 3 zero rows (a fixed domain), merged by a re-aggregation.
    zeros = spark.createDataFrame(
        [("total", None)] + [("hour", str(h)) for h in range(24)] + [("price_bucket", b) for b in PRICE_BUCKETS],
        "grouping string, key string",
    ).select("grouping", "key", F.lit(0).cast("bigint").alias("count"), F.lit(0).cast("decimal(38,6)").alias("s"))
    return (
        observed.unionByName(zeros)
        .groupBy("grouping", "key")
        .agg(F.sum("count").cast("bigint").alias("count"), _as_double(F.sum("s")).alias("sum"))
    )


METRICS_DOCUMENT_SCHEMA = T.StructType(
    [
        T.StructField("revenue_by_brand", T.MapType(T.StringType(), T.DoubleType())),
        T.StructField("count_by_category", T.MapType(T.StringType(), T.LongType())),
        T.StructField(
            "hourly_stats",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField("hour", T.IntegerType()),
                        T.StructField("count", T.LongType()),
                        T.StructField("sum", T.DoubleType()),
                        T.StructField("mean", T.DoubleType()),
                    ]
                )
            ),
        ),
        T.StructField(
            "monthly_stats",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField("year", T.IntegerType()),
                        T.StructField("month", T.IntegerType()),
                        T.StructField("count", T.LongType()),
                        T.StructField("sum", T.DoubleType()),
                        T.StructField("mean", T.DoubleType()),
                    ]
                )
            ),
        ),
        T.StructField(
            "price_bucket_stats",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField("price_bucket", T.StringType()),
                        T.StructField("count", T.LongType()),
                        T.StructField("mean", T.DoubleType()),
                        T.StructField("std", T.DoubleType()),
                        T.StructField("min", T.DoubleType()),
                        T.StructField("max", T.DoubleType()),
                    ]
                )
            ),
        ),
        T.StructField("total_events", T.LongType()),
        T.StructField("total_revenue", T.DoubleType()),
        T.StructField("unique_users", T.LongType()),
        T.StructField("unique_products", T.LongType()),
    ]
)

def metrics_document_from_groups(
    groups: DataFrame,
    top_brands_k: int = TOP_BRANDS_K,
    top_categories_k: int = TOP_CATEGORIES_K,
    distinct: DataFrame | None = None,
) -> DataFrame:
    """Assemble the one-row metrics document from the output of ``metric_groups``.

    ``groups`` should be materialized (it is read by several branches).  Each
    branch is bounded: top-k lists, 24 hours, the observed months, 3 bands and
    single counts; they are unioned and folded by one global aggregate.
    ``distinct`` optionally gives ``unique_users`` and ``unique_products`` in
    one row; otherwise they are the sizes of the user and product groups of
    ``metric_groups(with_ids=True)``.
    """

    def part(gname: str) -> DataFrame:
        return groups.where(F.col("gid") == grouping_id_of(gname))

    brands = top_k(part("brand").select("brand", _as_double(F.col("s")).alias("revenue")), "brand", "revenue", top_brands_k)
    cats = top_k(part("category_top").select("category_top", F.col("n").alias("count")), "category_top", "count", top_categories_k)
    pieces = [
        brands.select(F.struct("rank", "brand", "revenue").alias("b")),
        cats.select(F.struct("rank", "category_top", "count").alias("c")),
        part("hour").select(F.struct("hour", "n", "s").alias("h")),
        part("month").select(F.struct("year", "month", "n", "s").alias("m")),
        part("price_bucket").select(F.struct("price_bucket", "n", "s", "sd", "lo", "hi").alias("p")),
        part("total").select(F.col("n").alias("total_events"), F.col("s").alias("total_s")),
    ]
    if distinct is None:
        pieces += [
            part("user").agg(F.count(F.lit(1)).alias("unique_users")),
            part("product").agg(F.count(F.lit(1)).alias("unique_products")),
        ]
    else:
        pieces.append(distinct.select("unique_users", "unique_products"))
    u = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), pieces)
    folded = u.agg(
        F.collect_list("b").alias("b"),
        F.collect_list("c").alias("c"),
        F.collect_list("h").alias("h"),
        F.collect_list("m").alias("m"),
        F.collect_list("p").alias("p"),
        F.max("total_events").alias("total_events"),
        F.max("total_s").alias("total_s"),
        F.max("unique_users").alias("unique_users"),
        F.max("unique_products").alias("unique_products"),
    )
    folded = folded.withColumns(
        {
            "hm": F.map_from_entries(F.transform("h", lambda x: F.struct(x["hour"], x))),
            "bm": F.map_from_entries(F.transform("p", lambda x: F.struct(x["price_bucket"], x))),
        }
    )
    hours = F.col("hm")
    bands = F.col("bm")

    def hour_entry(i: Column) -> Column:
        e = F.try_element_at(hours, i)
        n = F.coalesce(e["n"], F.lit(0).cast("bigint"))
        s = F.coalesce(_as_double(e["s"]), F.lit(0.0))
        return F.struct(
            i.cast("int").alias("hour"),
            n.alias("count"),
            s.alias("sum"),
            F.coalesce(_as_double(e["s"]) / e["n"], F.lit(0.0)).alias("mean"),
        )

    def band_entry(b: Column) -> Column:
        e = F.try_element_at(bands, b)
        return F.struct(
            b.alias("price_bucket"),
            F.coalesce(e["n"], F.lit(0).cast("bigint")).alias("count"),
            F.coalesce(round_half_up(_as_double(e["s"]) / e["n"], 4), F.lit(0.0)).alias("mean"),
            F.coalesce(round_half_up(e["sd"], 4), F.lit(0.0)).alias("std"),
            F.coalesce(round_half_up(e["lo"], 4), F.lit(0.0)).alias("min"),
            F.coalesce(round_half_up(e["hi"], 4), F.lit(0.0)).alias("max"),
        )

    return folded.select(
        F.map_from_entries(
            F.transform(F.array_sort("b"), lambda x: F.struct(x["brand"], x["revenue"]))
        ).alias("revenue_by_brand"),
        F.map_from_entries(
            F.transform(F.array_sort("c"), lambda x: F.struct(x["category_top"], x["count"]))
        ).alias("count_by_category"),
        F.transform(F.sequence(F.lit(0), F.lit(23)), hour_entry).alias("hourly_stats"),
        F.transform(
            F.array_sort("m"),
            lambda x: F.struct(
                x["year"].alias("year"),
                x["month"].alias("month"),
                x["n"].alias("count"),
                _as_double(x["s"]).alias("sum"),
                (_as_double(x["s"]) / x["n"]).alias("mean"),
            ),
        ).alias("monthly_stats"),
        F.transform(F.array(*[F.lit(b) for b in PRICE_BUCKETS]), band_entry).alias("price_bucket_stats"),
        F.coalesce(F.col("total_events"), F.lit(0)).cast("bigint").alias("total_events"),
        F.coalesce(F.round(F.col("total_s"), 2).cast("double"), F.lit(0.0)).alias("total_revenue"),
        F.coalesce(F.col("unique_users"), F.lit(0)).cast("bigint").alias("unique_users"),
        F.coalesce(F.col("unique_products"), F.lit(0)).cast("bigint").alias("unique_products"),
    )


def metrics_document(
    clean: DataFrame, top_brands_k: int = TOP_BRANDS_K, top_categories_k: int = TOP_CATEGORIES_K
) -> DataFrame:
    """The stage 1 metrics document as one row of maps, lists and totals.

    The groupings are computed in one pass (``metric_groups``) and the small
    result is materialized once in the shared checkpoint folder.  The exact
    distinct users and products come from a separate aggregation that reads
    only the two id columns, so the wide price moments never travel with one
    row per user.
    """
    from shopflow.session import materialize

    groups = materialize(metric_groups(clean, with_ids=False))
    return metrics_document_from_groups(groups, top_brands_k, top_categories_k, distinct=distinct_counts(clean))


# Reference SQL (DuckDB) over the clean rows; ``clean`` is CLEAN_EVENTS_SQL.
EVENT_TOTALS_SQL = f"""
WITH clean AS ({CLEAN_EVENTS_SQL})
SELECT CAST(count(*) AS BIGINT) AS total_events,
       coalesce(CAST(round(sum(CAST(price AS DECIMAL(18,6))), 2) AS DOUBLE), 0.0) AS total_revenue
FROM clean
"""

DISTINCT_COUNTS_SQL = f"""
WITH clean AS ({CLEAN_EVENTS_SQL})
SELECT CAST(count(DISTINCT user_id) AS BIGINT) AS unique_users,
       CAST(count(DISTINCT product_id) AS BIGINT) AS unique_products
FROM clean
"""

KPI_SUMMARY_SQL = f"""
WITH clean AS ({CLEAN_EVENTS_SQL}),
k AS (
  SELECT CAST(count(*) AS BIGINT) AS total_events,
         coalesce(CAST(round(sum(CAST(price AS DECIMAL(18,6))), 2) AS DOUBLE), 0.0) AS total_revenue,
         CAST(count(DISTINCT user_id) AS BIGINT) AS unique_users,
         CAST(count(DISTINCT product_id) AS BIGINT) AS unique_products
  FROM clean
)
SELECT *, CASE WHEN unique_users = 0 THEN 0.0
               ELSE floor(total_revenue / unique_users * 100 + 0.5) / 100 END AS revenue_per_user
FROM k
"""

REVENUE_BY_BRAND_SQL = f"""
WITH clean AS ({CLEAN_EVENTS_SQL})
SELECT brand, CAST(sum(CAST(price AS DECIMAL(18,6))) AS DOUBLE) AS revenue FROM clean GROUP BY brand
"""

COUNT_BY_CATEGORY_SQL = f"""
WITH clean AS ({CLEAN_EVENTS_SQL})
SELECT category_top, CAST(count(*) AS BIGINT) AS count FROM clean GROUP BY category_top
"""

TOP_BRANDS_SQL = f"""
WITH clean AS ({CLEAN_EVENTS_SQL}),
r AS (SELECT brand, CAST(sum(CAST(price AS DECIMAL(18,6))) AS DOUBLE) AS revenue FROM clean GROUP BY brand)
SELECT CAST(row_number() OVER (ORDER BY revenue DESC, brand) AS INTEGER) AS rank, brand, revenue
FROM r ORDER BY revenue DESC, brand LIMIT 30
"""

TOP_CATEGORIES_SQL = f"""
WITH clean AS ({CLEAN_EVENTS_SQL}),
r AS (SELECT category_top, CAST(count(*) AS BIGINT) AS count FROM clean GROUP BY category_top)
SELECT CAST(row_number() OVER (ORDER BY count DESC, category_top) AS INTEGER) AS rank, category_top, count
FROM r ORDER BY count DESC, category_top LIMIT 20
"""

HOURLY_STATS_SQL = f"""
WITH clean AS ({CLEAN_EVENTS_SQL}),
h AS (SELECT CAST(range AS INTEGER) AS hour FROM range(24)),
a AS (SELECT hour, count(*) AS n, CAST(sum(CAST(price AS DECIMAL(18,6))) AS DOUBLE) AS s FROM clean GROUP BY hour)
SELECT h.hour, CAST(coalesce(a.n, 0) AS BIGINT) AS count, coalesce(a.s, 0.0) AS sum,
       coalesce(a.s / a.n, 0.0) AS mean
FROM h LEFT JOIN a ON h.hour = a.hour ORDER BY h.hour
"""

MONTHLY_STATS_SQL = f"""
WITH clean AS ({CLEAN_EVENTS_SQL})
SELECT year, month, CAST(count(*) AS BIGINT) AS count,
       CAST(sum(CAST(price AS DECIMAL(18,6))) AS DOUBLE) AS sum,
       CAST(sum(CAST(price AS DECIMAL(18,6))) AS DOUBLE) / count(*) AS mean
FROM clean GROUP BY year, month ORDER BY year, month
"""

MONTHLY_TREND_SQL = f"""
WITH clean AS ({CLEAN_EVENTS_SQL})
SELECT printf('%04d-%02d', year, month) AS period, CAST(count(*) AS BIGINT) AS events,
       CAST(sum(CAST(price AS DECIMAL(18,6))) AS DOUBLE) AS revenue,
       CAST(sum(CAST(price AS DECIMAL(18,6))) AS DOUBLE) / count(*) AS mean_price
FROM clean GROUP BY year, month ORDER BY period
"""

PRICE_BUCKET_STATS_SQL = f"""
WITH clean AS ({CLEAN_EVENTS_SQL}),
d(price_bucket, ord) AS (VALUES ('low', 0), ('mid', 1), ('high', 2)),
a AS (
  SELECT price_bucket, count(*) AS n, CAST(sum(CAST(price AS DECIMAL(18,6))) AS DOUBLE) AS s,
         stddev_pop(price) AS sd, min(price) AS lo, max(price) AS hi
  FROM clean GROUP BY price_bucket
)
SELECT d.price_bucket, CAST(coalesce(a.n, 0) AS BIGINT) AS count,
       coalesce(floor(a.s / a.n * 10000 + 0.5) / 10000, 0.0) AS mean,
       coalesce(floor(a.sd * 10000 + 0.5) / 10000, 0.0) AS std,
       coalesce(floor(a.lo * 10000 + 0.5) / 10000, 0.0) AS min,
       coalesce(floor(a.hi * 10000 + 0.5) / 10000, 0.0) AS max
FROM d LEFT JOIN a ON d.price_bucket = a.price_bucket ORDER BY d.ord
"""

METRICS_SINGLE_PASS_SQL = f"""
WITH clean AS ({CLEAN_EVENTS_SQL}),
g AS (
  SELECT 'total' AS grouping, NULL AS key, count(*) AS n, sum(CAST(price AS DECIMAL(18,6))) AS s FROM clean
  UNION ALL SELECT 'brand', brand, count(*), sum(CAST(price AS DECIMAL(18,6))) FROM clean GROUP BY brand
  UNION ALL SELECT 'category_top', category_top, count(*), sum(CAST(price AS DECIMAL(18,6))) FROM clean GROUP BY category_top
  UNION ALL SELECT 'month', printf('%04d-%02d', year, month), count(*), sum(CAST(price AS DECIMAL(18,6))) FROM clean GROUP BY year, month
  UNION ALL SELECT 'hour', CAST(h.range AS VARCHAR), count(c.price), sum(CAST(c.price AS DECIMAL(18,6)))
            FROM range(24) h LEFT JOIN clean c ON c.hour = h.range GROUP BY h.range
  UNION ALL SELECT 'price_bucket', d.b, count(c.price), sum(CAST(c.price AS DECIMAL(18,6)))
            FROM (VALUES ('low'), ('mid'), ('high')) d(b) LEFT JOIN clean c ON c.price_bucket = d.b GROUP BY d.b
)
SELECT grouping, key, CAST(n AS BIGINT) AS count, coalesce(CAST(s AS DOUBLE), 0.0) AS sum FROM g
"""
