"""Behavioural profile of each user.

The profile has fourteen features: spend statistics, activity span, category
entropy, top brand and loyalty, peak hour, weekend ratio and dominant price
band.  ``user_features`` computes them exactly over all of a user's events.

Plan shape, chosen for skew (one account can hold a large share of all rows):
every feature is an aggregate of either the user's rows or the user's counts
per category / brand / hour / band.  One ``GROUPING SETS`` aggregation builds
all of these counts from a single scan, with map-side partial aggregation, so a
hot user is reduced to a few rows per input partition before any shuffle.  A
second, small aggregation per user (sharing one exchange with the window that
gives each count its user total) finishes the features.  No step ever gathers
a user's raw events in one task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopflow.functions.columns import money_sum, round_half_up
from shopflow.operators.clean import CLEAN_EVENTS_SQL
from shopflow.schema import PRICE_BUCKETS, ROUNDED_FEATURES, USER_FEATURE_COLUMNS

_DIMENSIONS = ("category_top", "brand", "hour", "price_bucket")


def _month_index() -> Column:
    return F.col("year") * 12 + F.col("month")


def _month_of_index(i: Column) -> Column:
    return ((i - 1) % 12 + 1).cast("int")


def _mode(value: str, count: str = "n") -> Column:
    """Value with the largest count, ties to the smallest value (binary order)."""
    return F.min(F.struct((-F.col(count)).alias("neg"), F.col(value).alias("v")))["v"]


def _count_per(clean: DataFrame, keys: Sequence[str], dim: str) -> DataFrame:
    return clean.groupBy(*keys, dim).agg(F.count(F.lit(1)).alias("n"))


def user_spend_stats(clean: DataFrame, keys: Sequence[str] = ("user_id",)) -> DataFrame:
    """Events, and sum, mean, sample std (0 for one event), min and max of price per user."""
    return clean.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("frequency"),
        money_sum("price").cast("double").alias("total_spend"),
        (money_sum("price").cast("double") / F.count(F.lit(1))).alias("avg_price"),
        F.coalesce(F.stddev_samp("price"), F.lit(0.0)).alias("std_price"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
    )


def user_activity_span(clean: DataFrame, keys: Sequence[str] = ("user_id",)) -> DataFrame:
    """Month of the latest activity and months between first and last activity (at least 1)."""
    i = _month_index()
    return clean.groupBy(*keys).agg(
        _month_of_index(F.max(i)).alias("last_month"),
        F.greatest(F.max(i) - F.min(i), F.lit(1)).cast("int").alias("span_months"),
    )


def share_within_user(clean: DataFrame, dim: str = "category_top") -> DataFrame:
    """Each category's count and share of the user's clean events."""
    counts = _count_per(clean, ["user_id"], dim)
    total = F.sum("n").over(Window.partitionBy("user_id"))
    return counts.select("user_id", dim, F.col("n").cast("bigint").alias("n"), (F.col("n") / total).alias("p"))


def _entropy_from_counts(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    p = F.col("n") / F.sum("n").over(Window.partitionBy(*keys))
    # Adding 0.0 turns the -0.0 of a single category into 0.0.
    return counts.withColumn("p", p).groupBy(*keys).agg(
        (F.sum(-F.col("p") * F.log2("p")) + F.lit(0.0)).alias("entropy_cat")
    )


def user_category_entropy(clean: DataFrame, keys: Sequence[str] = ("user_id",)) -> DataFrame:
    """Shannon entropy in bits of the user's top-level categories."""
    return _entropy_from_counts(_count_per(clean, keys, "category_top"), keys)


def user_top_brand(clean: DataFrame, keys: Sequence[str] = ("user_id",)) -> DataFrame:
    """Most frequent brand per user; ties to the smallest brand."""
    return _count_per(clean, keys, "brand").groupBy(*keys).agg(_mode("brand").alias("top_brand"))


def user_brand_loyalty(clean: DataFrame, keys: Sequence[str] = ("user_id",)) -> DataFrame:
    """Share of the user's events that belong to their most frequent brand."""
    return (
        _count_per(clean, keys, "brand")
        .groupBy(*keys)
        .agg((F.max("n") / F.sum("n")).alias("brand_loyalty"))
    )


def user_peak_hour(clean: DataFrame, keys: Sequence[str] = ("user_id",)) -> DataFrame:
    """Most frequent UTC hour per user; ties to the smallest hour."""
    return _count_per(clean, keys, "hour").groupBy(*keys).agg(_mode("hour").alias("peak_hour"))


def user_weekend_ratio(clean: DataFrame, keys: Sequence[str] = ("user_id",)) -> DataFrame:
    """Share of the user's events on Saturday or Sunday."""
    return clean.groupBy(*keys).agg(
        (F.count_if(F.col("dow") >= 5) / F.count(F.lit(1))).alias("weekend_ratio")
    )


def user_dominant_bucket(clean: DataFrame, keys: Sequence[str] = ("user_id",)) -> DataFrame:
    """Most frequent price band per user; ties to the smallest name."""
    return _count_per(clean, keys, "price_bucket").groupBy(*keys).agg(_mode("price_bucket").alias("dominant_bucket"))


def _grouping_ids(keys: Sequence[str]) -> dict[str, int]:
    cols = list(keys) + list(_DIMENSIONS)
    n = len(cols)
    out = {}
    for name in ("user",) + _DIMENSIONS:
        members = set(keys) | ({name} if name != "user" else set())
        out[name] = sum(1 << (n - 1 - i) for i, c in enumerate(cols) if c not in members)
    return out


def user_feature_counts(clean: DataFrame, keys: Sequence[str] = ("user_id",)) -> DataFrame:
    """One pass over clean events: per-key totals and per-key counts of each dimension.

    ``GROUPING SETS ((keys), (keys, category_top), (keys, brand), (keys, hour),
    (keys, price_bucket))`` with partial aggregation before the shuffle.
    """
    keys = list(keys)
    sets = [[F.col(k) for k in keys]] + [[F.col(k) for k in keys] + [F.col(d)] for d in _DIMENSIONS]
    i = _month_index()
    return clean.groupingSets(sets, *[F.col(c) for c in keys + list(_DIMENSIONS)]).agg(
        F.grouping_id().alias("gid"),
        F.count(F.lit(1)).alias("n"),
        money_sum("price").alias("spend"),
        F.stddev_samp("price").alias("sd"),
        F.min("price").alias("lo"),
        F.max("price").alias("hi"),
        F.max(i).alias("i_max"),
        F.min(i).alias("i_min"),
        F.count_if(F.col("dow") >= 5).alias("weekend"),
    )


_TOTALS = ("spend", "sd", "lo", "hi", "i_max", "i_min", "weekend")


def compact_feature_counts(clean: DataFrame, keys: Sequence[str] = ("user_id",)) -> DataFrame:
    """The counts of ``user_feature_counts`` as they are best stored: prices and months only in the totals of each key.

    ``GROUPING SETS ((keys, category_top), (keys, brand), (keys, hour), (keys,
    price_bucket))`` carries only a count, at the price of a second scan for the totals.
    """
    keys, i = list(keys), _month_index()
    totals = clean.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        money_sum("price").alias("spend"),
        F.stddev_samp("price").alias("sd"),
        F.min("price").alias("lo"),
        F.max("price").alias("hi"),
        F.max(i).alias("i_max"),
        F.min(i).alias("i_min"),
        F.count_if(F.col("dow") >= 5).alias("weekend"),
    )
    sets = [[F.col(k) for k in keys] + [F.col(d)] for d in _DIMENSIONS]
    counts = clean.groupingSets(sets, *[F.col(c) for c in keys + list(_DIMENSIONS)]).agg(
        F.grouping_id().alias("gid"), F.count(F.lit(1)).alias("n")
    )
    user = totals.withColumn("gid", F.lit(_grouping_ids(keys)["user"]).cast("long"))
    return counts.unionByName(user, allowMissingColumns=True).select(*keys, *_DIMENSIONS, "gid", "n", *_TOTALS)


def merge_feature_counts(parts: DataFrame, keys: Sequence[str] = ("user_id",)) -> DataFrame:
    """The counts of several batches of events, as ``compact_feature_counts`` gives them, added up to those of all.

    The squared deviations of a union are those of its parts plus each part's
    own distance from the common mean. A user has few counts, however many
    events, so one shuffle by user serves every step from here on.
    """
    keys = list(keys)
    parts = parts.repartition(*keys)
    is_user = F.col("gid") == _grouping_ids(keys)["user"]
    whole = Window.partitionBy(*keys)
    common_mean = F.sum("spend").over(whole).cast("double") / F.sum("n").over(whole)
    shift = F.col("spend").cast("double") / F.col("n") - common_mean
    within = F.coalesce(F.col("sd") * F.col("sd") * (F.col("n") - 1), F.lit(0.0))
    totals = (
        parts.where(is_user)
        .withColumn("squares", within + F.col("n") * shift * shift)
        .groupBy(*keys, "gid")
        .agg(
            F.sum("n").alias("n"),
            F.sum("spend").alias("spend"),
            F.sqrt(F.try_divide(F.sum("squares"), (F.sum("n") - 1).cast("double"))).alias("sd"),
            F.min("lo").alias("lo"),
            F.max("hi").alias("hi"),
            F.max("i_max").alias("i_max"),
            F.min("i_min").alias("i_min"),
            F.sum("weekend").alias("weekend"),
        )
    )
    counts = parts.where(~is_user).groupBy(*keys, "gid", *_DIMENSIONS).agg(F.sum("n").alias("n"))
    return counts.unionByName(totals, allowMissingColumns=True).select(*keys, *_DIMENSIONS, "gid", "n", *_TOTALS)


def _largest(counts: Mapping[object, Column]) -> Column:
    """The value with the largest count, ties to the first value."""
    values, numbers = F.array(*[F.lit(v) for v in counts]), F.array(*counts.values())
    return F.element_at(values, F.array_position(numbers, F.array_max(numbers)).cast("int"))


def _narrow_user_features(clean: DataFrame, keys: list[str]) -> DataFrame:
    """Same aggregates as the single pass, from two aggregations joined on the keys.

    Hours and price bands are few, so they are counted in columns beside the
    price, calendar and weekend aggregates, one row per key. Only categories
    and brands get a row per value, which carries just a count; these rows are
    most of what a task has to hold.  On a columnar table the two scans
    together read about what one scan reads, and both results are partitioned
    by the keys, so the join adds no exchange. Several keys are joined as one
    struct, in which a missing source equals another.
    """
    names, i = keys, _month_index()
    if len(names) > 1:
        clean, keys = clean.withColumn("key", F.struct(*names)), ["key"]
    totals = clean.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("frequency"),
        money_sum("price").alias("spend"),
        F.stddev_samp("price").alias("sd"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        F.max(i).alias("i_max"),
        F.min(i).alias("i_min"),
        F.count_if(F.col("dow") >= 5).alias("weekend"),
        _largest({h: F.count_if(F.col("hour") == h) for h in range(24)}).alias("peak_hour"),
        _largest({b: F.count_if(F.col("price_bucket") == b) for b in sorted(PRICE_BUCKETS)}).alias("dominant_bucket"),
    )
    cols = [*keys, "category_top", "brand"]
    counts = clean.groupingSets([[F.col(c) for c in [*keys, d]] for d in cols[-2:]], *[F.col(c) for c in cols]).agg(
        F.grouping("brand").alias("is_category"), F.count(F.lit(1)).alias("n")
    )
    is_category, n = F.col("is_category") == 1, F.col("n")
    # Entropy from sums that need no total beforehand, so that counts are added up as they come, not sorted by key.
    events = F.sum(F.when(is_category, n))
    entropy = F.log2(events.cast("double")) - F.sum(F.when(is_category, n * F.log2(n.cast("double")))) / events
    modes = counts.groupBy(*keys).agg(
        round_half_up(entropy, 12).alias("entropy_cat"),
        F.min(F.when(~is_category, F.struct((-n).alias("neg"), F.col("brand").alias("v"))))["v"].alias("top_brand"),
        F.max(F.when(~is_category, n)).alias("top_brand_n"),
    )
    joined = totals.join(modes, keys)
    return joined if names == keys else joined.select("key.*", "*").drop("key")


def user_features(
    clean: DataFrame, keys: Sequence[str] = ("user_id",), rounded: bool = True, narrow: bool = False
) -> DataFrame:
    """The fourteen-feature profile per key (``user_id`` by default), exact over all rows.

    The eight double features are rounded to 4 places (halves up) unless
    ``rounded`` is false.  The result does not depend on how the rows are
    split into files or partitions.  ``narrow=True`` computes the same
    features from two aggregations over disjoint columns (see
    ``_narrow_user_features``), the better plan when reading a columnar clean
    table; the default single pass suits raw input that must be parsed once.
    """
    keys = list(keys)
    if narrow:
        return _finish_features(_narrow_user_features(clean, keys), keys, rounded)
    return features_from_counts(user_feature_counts(clean, keys), keys, rounded)


def features_from_counts(counts: DataFrame, keys: Sequence[str] = ("user_id",), rounded: bool = True) -> DataFrame:
    """The fourteen features from the output of ``user_feature_counts`` or ``merge_feature_counts``."""
    keys = list(keys)
    gids = _grouping_ids(keys)
    gid = F.col("gid")
    is_user = gid == gids["user"]
    total = F.max(F.when(is_user, F.col("n"))).over(Window.partitionBy(*keys))
    with_total = counts.withColumn("total", total)
    p = F.col("n") / F.col("total")

    def mode_of(dim: str) -> Column:
        return F.min(
            F.when(gid == gids[dim], F.struct((-F.col("n")).alias("neg"), F.col(dim).alias("v")))
        )["v"]

    agg = with_total.groupBy(*keys).agg(
        F.max(F.when(is_user, F.col("n"))).alias("frequency"),
        F.max(F.when(is_user, F.col("spend"))).alias("spend"),
        F.max(F.when(is_user, F.col("sd"))).alias("sd"),
        F.max(F.when(is_user, F.col("lo"))).alias("min_price"),
        F.max(F.when(is_user, F.col("hi"))).alias("max_price"),
        F.max(F.when(is_user, F.col("i_max"))).alias("i_max"),
        F.max(F.when(is_user, F.col("i_min"))).alias("i_min"),
        F.max(F.when(is_user, F.col("weekend"))).alias("weekend"),
        (F.sum(F.when(gid == gids["category_top"], -p * F.log2(p))) + F.lit(0.0)).alias("entropy_cat"),
        mode_of("brand").alias("top_brand"),
        F.max(F.when(gid == gids["brand"], F.col("n"))).alias("top_brand_n"),
        mode_of("hour").alias("peak_hour"),
        mode_of("price_bucket").alias("dominant_bucket"),
    )
    return _finish_features(agg, keys, rounded)


def _finish_features(agg: DataFrame, keys: list[str], rounded: bool) -> DataFrame:
    out = agg.select(
        *keys,
        F.col("frequency").cast("bigint").alias("frequency"),
        F.col("spend").cast("double").alias("total_spend"),
        (F.col("spend").cast("double") / F.col("frequency")).alias("avg_price"),
        F.coalesce(F.col("sd"), F.lit(0.0)).alias("std_price"),
        "min_price",
        "max_price",
        _month_of_index(F.col("i_max")).alias("last_month"),
        F.greatest(F.col("i_max") - F.col("i_min"), F.lit(1)).cast("int").alias("span_months"),
        "entropy_cat",
        "top_brand",
        (F.col("top_brand_n") / F.col("frequency")).alias("brand_loyalty"),
        F.col("peak_hour").cast("int").alias("peak_hour"),
        (F.col("weekend") / F.col("frequency")).alias("weekend_ratio"),
        "dominant_bucket",
    )
    if rounded:
        out = out.withColumns({c: round_half_up(F.col(c), 4) for c in ROUNDED_FEATURES})
    return out


def user_features_by_source(clean: DataFrame, narrow: bool = False) -> DataFrame:
    """The same fourteen features per (user, source file)."""
    cols = ["user_id", "source"] + list(USER_FEATURE_COLUMNS[1:])
    return user_features(clean, keys=("user_id", "source"), narrow=narrow).select(*cols)


def merge_user_features(by_source: DataFrame) -> DataFrame:
    """Merge per-source feature rows into one row per user, by fixed per-feature rules.

    Sums for frequency and total_spend; unweighted means for avg_price,
    std_price, entropy_cat, brand_loyalty and weekend_ratio; least min_price;
    greatest max_price, span_months and last_month (by month number);
    peak_hour from the smallest source name; top_brand and dominant_bucket from
    the source with most rows, ties to the smallest source name.  A user with
    one source keeps that row.  Merged values are not rounded again.  At most
    one row per source reaches each user group, so groups stay small.
    """
    busiest = F.min(
        F.struct(
            (-F.col("frequency")).alias("neg"),
            F.col("source").alias("src"),
            F.col("top_brand").alias("top_brand"),
            F.col("dominant_bucket").alias("dominant_bucket"),
        )
    )
    merged = by_source.groupBy("user_id").agg(
        F.sum("frequency").cast("bigint").alias("frequency"),
        F.sum("total_spend").alias("total_spend"),
        F.avg("avg_price").alias("avg_price"),
        F.avg("std_price").alias("std_price"),
        F.min("min_price").alias("min_price"),
        F.max("max_price").alias("max_price"),
        F.max("last_month").alias("last_month"),
        F.max("span_months").alias("span_months"),
        F.avg("entropy_cat").alias("entropy_cat"),
        busiest.alias("busiest"),
        F.avg("brand_loyalty").alias("brand_loyalty"),
        F.min_by("peak_hour", "source").alias("peak_hour"),
        F.avg("weekend_ratio").alias("weekend_ratio"),
        F.count(F.lit(1)).alias("n_sources"),
        F.first("total_spend").alias("one_spend"),
        F.first("avg_price").alias("one_avg"),
        F.first("std_price").alias("one_std"),
        F.first("entropy_cat").alias("one_entropy"),
        F.first("brand_loyalty").alias("one_loyalty"),
        F.first("weekend_ratio").alias("one_weekend"),
    )
    single = F.col("n_sources") == 1

    def keep_single(merged_col: str, single_col: str) -> Column:
        # A one-source user keeps its value exactly (a mean of one value may differ in the last bit).
        return F.when(single, F.col(single_col)).otherwise(F.col(merged_col))

    return merged.select(
        "user_id",
        "frequency",
        keep_single("total_spend", "one_spend").alias("total_spend"),
        keep_single("avg_price", "one_avg").alias("avg_price"),
        keep_single("std_price", "one_std").alias("std_price"),
        "min_price",
        "max_price",
        "last_month",
        "span_months",
        keep_single("entropy_cat", "one_entropy").alias("entropy_cat"),
        F.col("busiest.top_brand").alias("top_brand"),
        keep_single("brand_loyalty", "one_loyalty").alias("brand_loyalty"),
        "peak_hour",
        keep_single("weekend_ratio", "one_weekend").alias("weekend_ratio"),
        F.col("busiest.dominant_bucket").alias("dominant_bucket"),
    )


def split_single_multi_source(clean: DataFrame) -> DataFrame:
    """Number of sources each user appears in, and whether it is exactly one."""
    return (
        clean.groupBy("user_id")
        .agg(F.count_distinct("source").alias("sources"))
        .withColumn("single", F.col("sources") == 1)
    )


# Reference SQL (DuckDB) for the per-user features.
USER_SPEND_STATS_SQL = f"""
WITH clean AS ({CLEAN_EVENTS_SQL})
SELECT user_id, CAST(count(*) AS BIGINT) AS frequency,
       CAST(sum(CAST(price AS DECIMAL(18,6))) AS DOUBLE) AS total_spend,
       CAST(sum(CAST(price AS DECIMAL(18,6))) AS DOUBLE) / count(*) AS avg_price,
       coalesce(stddev_samp(price), 0.0) AS std_price,
       min(price) AS min_price, max(price) AS max_price
FROM clean GROUP BY user_id
"""

USER_ACTIVITY_SPAN_SQL = f"""
WITH clean AS ({CLEAN_EVENTS_SQL})
SELECT user_id, CAST((max(year * 12 + month) - 1) % 12 + 1 AS INTEGER) AS last_month,
       CAST(greatest(max(year * 12 + month) - min(year * 12 + month), 1) AS INTEGER) AS span_months
FROM clean GROUP BY user_id
"""

USER_CATEGORY_ENTROPY_SQL = f"""
WITH clean AS ({CLEAN_EVENTS_SQL}),
c AS (SELECT user_id, category_top, count(*) AS n FROM clean GROUP BY ALL),
p AS (SELECT user_id, n / sum(n) OVER (PARTITION BY user_id) AS p FROM c)
SELECT user_id, sum(-p * log2(p)) + 0.0 AS entropy_cat FROM p GROUP BY user_id
"""

_MODE_SQL = """
WITH clean AS ({clean}),
c AS (SELECT user_id, {dim}, count(*) AS n FROM clean GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY n DESC, {dim}) AS rn FROM c)
SELECT user_id, {dim} AS {name} FROM r WHERE rn = 1
"""

USER_TOP_BRAND_SQL = _MODE_SQL.format(clean=CLEAN_EVENTS_SQL, dim="brand", name="top_brand")

USER_PEAK_HOUR_SQL = _MODE_SQL.format(clean=CLEAN_EVENTS_SQL, dim="hour", name="peak_hour")

USER_DOMINANT_BUCKET_SQL = _MODE_SQL.format(clean=CLEAN_EVENTS_SQL, dim="price_bucket", name="dominant_bucket")

USER_BRAND_LOYALTY_SQL = f"""
WITH clean AS ({CLEAN_EVENTS_SQL}),
c AS (SELECT user_id, brand, count(*) AS n FROM clean GROUP BY ALL)
SELECT user_id, max(n) / sum(n) AS brand_loyalty FROM c GROUP BY user_id
"""

USER_WEEKEND_RATIO_SQL = f"""
WITH clean AS ({CLEAN_EVENTS_SQL})
SELECT user_id, count(*) FILTER (WHERE dow >= 5) / count(*) AS weekend_ratio FROM clean GROUP BY user_id
"""

SHARE_WITHIN_USER_SQL = f"""
WITH clean AS ({CLEAN_EVENTS_SQL}),
c AS (SELECT user_id, category_top, count(*) AS n FROM clean GROUP BY ALL)
SELECT user_id, category_top, CAST(n AS BIGINT) AS n, n / sum(n) OVER (PARTITION BY user_id) AS p FROM c
"""

SPLIT_SINGLE_MULTI_SOURCE_SQL = f"""
WITH clean AS ({CLEAN_EVENTS_SQL})
SELECT user_id, CAST(count(DISTINCT source) AS BIGINT) AS sources, count(DISTINCT source) = 1 AS single
FROM clean GROUP BY user_id
"""

_FEATURES_BODY_SQL = """
WITH clean AS ({clean}),
base AS (
  SELECT {keys}, count(*) AS frequency,
         CAST(sum(CAST(price AS DECIMAL(18,6))) AS DOUBLE) AS total_spend,
         CAST(sum(CAST(price AS DECIMAL(18,6))) AS DOUBLE) / count(*) AS avg_price,
         coalesce(stddev_samp(price), 0.0) AS std_price,
         min(price) AS min_price, max(price) AS max_price,
         CAST((max(year * 12 + month) - 1) % 12 + 1 AS INTEGER) AS last_month,
         CAST(greatest(max(year * 12 + month) - min(year * 12 + month), 1) AS INTEGER) AS span_months,
         count(*) FILTER (WHERE dow >= 5) / count(*) AS weekend_ratio
  FROM clean GROUP BY {keys}
),
cat AS (SELECT {keys}, category_top, count(*) AS n FROM clean GROUP BY ALL),
ent AS (
  SELECT {keys}, sum(-p * log2(p)) + 0.0 AS entropy_cat
  FROM (SELECT *, n / sum(n) OVER (PARTITION BY {keys}) AS p FROM cat) GROUP BY {keys}
),
br AS (
  SELECT {keys}, brand, n, row_number() OVER (PARTITION BY {keys} ORDER BY n DESC, brand) AS rn
  FROM (SELECT {keys}, brand, count(*) AS n FROM clean GROUP BY ALL)
),
hr AS (
  SELECT {keys}, hour, row_number() OVER (PARTITION BY {keys} ORDER BY n DESC, hour) AS rn
  FROM (SELECT {keys}, hour, count(*) AS n FROM clean GROUP BY ALL)
),
bk AS (
  SELECT {keys}, price_bucket, row_number() OVER (PARTITION BY {keys} ORDER BY n DESC, price_bucket) AS rn
  FROM (SELECT {keys}, price_bucket, count(*) AS n FROM clean GROUP BY ALL)
)
SELECT {bkeys}, CAST(b.frequency AS BIGINT) AS frequency,
       floor(b.total_spend * 10000 + 0.5) / 10000 AS total_spend,
       floor(b.avg_price * 10000 + 0.5) / 10000 AS avg_price,
       floor(b.std_price * 10000 + 0.5) / 10000 AS std_price,
       floor(b.min_price * 10000 + 0.5) / 10000 AS min_price,
       floor(b.max_price * 10000 + 0.5) / 10000 AS max_price,
       b.last_month, b.span_months,
       floor(e.entropy_cat * 10000 + 0.5) / 10000 AS entropy_cat,
       br.brand AS top_brand,
       floor(br.n / b.frequency * 10000 + 0.5) / 10000 AS brand_loyalty,
       CAST(hr.hour AS INTEGER) AS peak_hour,
       floor(b.weekend_ratio * 10000 + 0.5) / 10000 AS weekend_ratio,
       bk.price_bucket AS dominant_bucket
FROM base b
JOIN ent e USING ({keys})
JOIN br USING ({keys})
JOIN hr USING ({keys})
JOIN bk USING ({keys})
WHERE br.rn = 1 AND hr.rn = 1 AND bk.rn = 1
"""

USER_FEATURES_SQL = _FEATURES_BODY_SQL.format(clean=CLEAN_EVENTS_SQL, keys="user_id", bkeys="user_id")

USER_FEATURES_BY_SOURCE_SQL = _FEATURES_BODY_SQL.format(
    clean=CLEAN_EVENTS_SQL, keys="user_id, source", bkeys="user_id, source"
)

BUILD_USER_FEATURES_SQL = f"""
WITH bs AS ({USER_FEATURES_BY_SOURCE_SQL})
SELECT user_id,
       CAST(sum(frequency) AS BIGINT) AS frequency,
       sum(total_spend) AS total_spend,
       avg(avg_price) AS avg_price,
       avg(std_price) AS std_price,
       min(min_price) AS min_price,
       max(max_price) AS max_price,
       max(last_month) AS last_month,
       max(span_months) AS span_months,
       avg(entropy_cat) AS entropy_cat,
       first(top_brand ORDER BY frequency DESC, source) AS top_brand,
       avg(brand_loyalty) AS brand_loyalty,
       first(peak_hour ORDER BY source) AS peak_hour,
       avg(weekend_ratio) AS weekend_ratio,
       first(dominant_bucket ORDER BY frequency DESC, source) AS dominant_bucket
FROM bs GROUP BY user_id
"""
