"""Exact interpolated quantiles per group with bounded memory per task.

Spark's exact ``percentile`` keeps every distinct value of a group in one
aggregation buffer.  Here each group's quantile is found in two passes:

1. a mergeable approximate sketch (``percentile_approx``, rank error at most
   ``n / accuracy``) gives, for each wanted probability, a bracket ``[lo, hi]``
   whose ranks surround the exact rank;
2. one aggregation counts the values below ``lo``, equal to ``lo`` and equal to
   ``hi``, and collects only the values strictly between ``lo`` and ``hi``
   (about ``4 n / accuracy`` of them, ties excluded), from which the exact order
   statistics are read.

The result is the linear interpolation at position ``(n - 1) * q`` of the
sorted values, as for ``percentile``.  Should a bracket ever miss (it cannot
within the sketch's error bound), that group falls back to ``percentile``.
The bracket table has one row per group; it is broadcast to the value scan
when the group count is small (features, segments) and joined with a shuffle
otherwise.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopflow.session import materialize


# Largest bracket table (one row per group) broadcast to the value scan.
MAX_BROADCAST_GROUPS = 100_000


def _pick(rank: Column, below: Column, n_lo: Column, mids: Column, n_hi: Column, lo: Column, hi: Column) -> Column:
    """The value at 0-based ``rank`` of the sorted group, or null when it lies outside the bracket."""
    i = rank - below
    j = i - n_lo
    k = j - F.size(mids)
    return (
        F.when(i < 0, F.lit(None).cast("double"))
        .when(i < n_lo, lo)
        .when(j < F.size(mids), F.element_at(mids, (j + 1).cast("int")))
        .when(k < n_hi, hi)
    )


def exact_quantiles(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    probs: Sequence[float],
    accuracy: int = 10000,
) -> DataFrame:
    """``group_cols``, ``n`` and one column ``q0, q1, ...`` per probability (nulls are skipped)."""
    groups = list(group_cols)
    if not groups:
        raise ValueError("exact_quantiles needs at least one grouping column")
    data = df.select(*groups, F.col(value_col).cast("double").alias("v")).where(F.col("v").isNotNull())
    eps = 2.0 / accuracy + 1e-12
    lows = [max(0.0, p - eps) for p in probs]
    highs = [min(1.0, p + eps) for p in probs]
    brackets = data.groupBy(*groups).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("v", lows + highs, accuracy).alias("b"),
    )
    m = len(probs)
    brackets = brackets.select(
        *groups,
        "n",
        *[F.col("b").getItem(j).alias(f"lo{j}") for j in range(m)],
        *[F.col("b").getItem(m + j).alias(f"hi{j}") for j in range(m)],
    )
    # One row per group: computed once, and broadcast only when the group count is small.
    brackets = materialize(brackets)
    small = brackets.count() <= MAX_BROADCAST_GROUPS
    joined = data.join(F.broadcast(brackets) if small else brackets, groups)
    v = F.col("v")
    aggs = [F.first("n").alias("n")]
    for j in range(m):
        lo, hi = F.col(f"lo{j}"), F.col(f"hi{j}")
        aggs += [
            F.first(lo).alias(f"lo{j}"),
            F.first(hi).alias(f"hi{j}"),
            F.count_if(v < lo).alias(f"below{j}"),
            F.count_if(v == lo).alias(f"nlo{j}"),
            F.count_if((v == hi) & (hi > lo)).alias(f"nhi{j}"),
            F.sort_array(F.collect_list(F.when((v > lo) & (v < hi), v))).alias(f"mid{j}"),
        ]
    sel = joined.groupBy(*groups).agg(*aggs)
    outs = []
    for j, p in enumerate(probs):
        pos = (F.col("n") - 1).cast("double") * F.lit(float(p))
        r = F.floor(pos).cast("bigint")
        frac = pos - r
        args = (F.col(f"below{j}"), F.col(f"nlo{j}"), F.col(f"mid{j}"), F.col(f"nhi{j}"), F.col(f"lo{j}"), F.col(f"hi{j}"))
        a = _pick(r, *args)
        b = F.when(frac > 0, _pick(r + 1, *args)).otherwise(a)
        outs.append(F.when(frac > 0, a + (b - a) * frac).otherwise(a).alias(f"q{j}"))
    result = materialize(sel.select(*groups, "n", *outs))
    missed = F.lit(False)
    for j in range(m):
        missed = missed | F.col(f"q{j}").isNull()
    if result.where(missed).limit(1).count() == 0:
        return result
    fallback = data.groupBy(*groups).agg(
        F.count(F.lit(1)).alias("n"), F.percentile("v", F.array(*[F.lit(float(p)) for p in probs])).alias("pq")
    )
    return fallback.select(*groups, "n", *[F.col("pq").getItem(j).alias(f"q{j}") for j in range(m)])
