"""Mixing the documents of several sources in wanted proportions, without repeating any of them too often.

Sources share the words of the mix by weight. A source that would be repeated
more than the allowed number of epochs is held at that number, and what it
leaves over goes to the others by weight, until none is above its limit. Every
document of a source is then taken the same whole number of times; the
remaining fraction of an epoch takes documents in a seeded random order. A
report counts the last of them in part, so that each source meets its target to
the word; the mix itself holds whole documents only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopflow.session import materialize, scratch_path

WORDS = r"[^\x20\x09-\x0D]+"

#: The random order of a source is summed up in this many ranges before single documents are looked at.
ORDER_BITS = 12


def word_count(text: Column) -> Column:
    """Words between ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORDS)), F.lit(0)).cast("long")


def shared_targets(sources: DataFrame, max_epochs: float) -> DataFrame:
    """``sources`` (``source_size``, ``weight``) with ``target``: what each gives to a mix of the same total size."""
    limit = max_epochs * F.col("source_size")
    level = F.lit(0.0)
    rate, before = 0.0, None
    while rate != before:
        before = rate
        clamped = (F.col("weight") * F.lit(rate) >= limit) & F.lit(rate > 0)
        held, free, total = sources.agg(
            F.sum(F.when(clamped, limit).otherwise(0.0)),
            F.sum(F.when(clamped, 0.0).otherwise(F.col("weight"))).cast("double"),
            F.sum("source_size"),
        ).first()
        if free:
            rate = max(rate, (total - held) / free)
        level = F.lit(rate) * F.col("weight")
    return sources.withColumn("target", F.least(limit, level).cast("double"))


def mix_plan(sized: DataFrame, weight: Column, max_epochs: float = 3.0) -> DataFrame:
    """One row per source: its size, target, whole copies, and where its random order is cut.

    ``sized`` has ``source``, ``size`` and ``draw``, the place in the random
    order, which only copies of a document share. ``weight`` may use
    ``source_rank`` (from 0, by code point, null last) and ``source_size``.
    An empty table gives no rows; a source of size 0 has the target 0.
    """
    ordered = sized.select("source", "size", "draw").withColumn("range", _range(F.col("draw")))
    ranges = materialize(ordered.groupBy("source", "range").agg(F.sum("size").alias("words")))
    sources = ranges.groupBy("source").agg(F.sum("words").alias("source_size"))
    by_code_point = Window.orderBy(F.col("source").asc_nulls_last())
    ranked = sources.withColumn("source_rank", F.row_number().over(by_code_point) - 1)
    targets = shared_targets(materialize(ranked.withColumn("weight", weight.cast("double"))), max_epochs)
    epochs = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    targets = targets.withColumn("copies", F.floor(epochs)).withColumn(
        "wanted", F.greatest(F.lit(0.0), F.col("target") - F.col("copies") * F.col("source_size"))
    )
    cut_range = _cut(_joined(ranges, targets.select("source", "wanted")), "range").select(
        "source", F.col("range").alias("cut_range"), F.col("rest").alias("wanted")
    )
    inside = _joined(ordered, cut_range).where(F.col("range") == F.col("cut_range"))
    draws = inside.groupBy("source", "draw", "wanted").agg(F.sum("size").alias("words"), F.count("*").alias("cut_rows"))
    share = (F.col("rest") / F.col("words")).alias("cut_share")
    cut_draw = _cut(draws, "draw").select(F.col("source").alias("cut_source"), F.col("draw").alias("cut_draw"), share, "cut_rows")
    plan = targets.join(cut_draw, F.col("source").eqNullSafe(F.col("cut_source")), "left")
    path = scratch_path(sized.sparkSession, "mix-plan")
    plan.select("source", "source_size", "target", "copies", "cut_draw", "cut_share", "cut_rows").write.parquet(path)
    return sized.sparkSession.read.parquet(path)


def sized_documents(documents: DataFrame, seed: int, *others: Column | str) -> DataFrame:
    """``others`` with ``source``, ``size`` and ``draw`` of every document."""
    draw = F.shiftrightunsigned(F.xxhash64("doc_id", "text", F.lit(seed)), 1)
    return documents.select("source", word_count(F.col("text")).alias("size"), draw.alias("draw"), *others)


def taken(sized: DataFrame, plan: DataFrame) -> DataFrame:
    """``sized`` with the columns of ``plan`` and ``share``, what is taken of a document beside its whole copies."""
    at_cut = F.when(F.col("draw") == F.col("cut_draw"), F.col("cut_share")).otherwise(0.0)
    share = F.when(F.col("draw") < F.col("cut_draw"), 1.0).otherwise(at_cut)
    return _joined(sized, plan).withColumn("share", share)


def _range(draw: Column) -> Column:
    return F.shiftright(draw, 63 - ORDER_BITS)


def _joined(df: DataFrame, by_source: DataFrame) -> DataFrame:
    """An inner join by source in which null equals null."""
    other = by_source.withColumnRenamed("source", "__source")
    return df.join(other, F.col("source").eqNullSafe(F.col("__source"))).drop("__source")


def _cut(df: DataFrame, order: str) -> DataFrame:
    """Per source, the row in which the running sum of ``words`` passes ``wanted``, and the ``rest`` wanted of it."""
    before = F.sum("words").over(Window.partitionBy("source").orderBy(order)) - F.col("words")
    rows = df.withColumn("rest", F.col("wanted") - before)
    return rows.where((F.col("rest") > 0) & (F.col("rest") <= F.col("words")))


def mix_report(documents: DataFrame, weight: Column, max_epochs: float = 3.0, seed: int = 0) -> DataFrame:
    """How many words of each document a mix of all documents takes.

    Returns ``doc_id``, ``size``, ``source_size``, ``target`` and ``taken``. The
    texts are read once; null and empty texts have size 0 and give nothing. The
    same seed gives the same choice again; copies that share an id are taken alike.
    """
    sized = materialize(sized_documents(documents, seed, "doc_id"))
    mixed = taken(sized, mix_plan(sized, weight, max_epochs))
    part = F.least(F.col("size"), F.round(F.col("size") * F.col("share")).cast("long"))
    words = (F.col("copies") * F.col("size") + part).cast("long")
    return mixed.select("doc_id", "size", "source_size", "target", words.alias("taken"))


def mixed_documents(documents: DataFrame, weight: Column, max_epochs: float = 3.0, seed: int = 0) -> DataFrame:
    """The documents of the mix themselves, each as often as it is taken, with the columns of ``documents``.

    Every document is whole. The one at the cut of its source is taken or left
    out, whichever brings the source nearer its target; of many equal rows at
    the cut, each is taken by chance. Missing and repeated ids do not matter.
    Documents without words are never taken.
    """
    row = F.struct(*[F.col(f"`{c}`") for c in documents.columns]).alias("row")
    plan = mix_plan(materialize(sized_documents(documents, seed)), weight, max_epochs)
    mixed = taken(sized_documents(documents, seed, row), plan)
    alone = F.col("cut_rows").isNull() | (F.col("cut_rows") == 1)
    once_more = F.when(alone | (F.col("share") == 1), F.col("share") >= 0.5).otherwise(F.rand(seed) < F.col("share"))
    copies = F.when(F.col("size") > 0, F.col("copies") + once_more.cast("int")).otherwise(0)
    repeated = mixed.select("row", F.explode(F.array_repeat(F.lit(True), copies.cast("int"))))
    return repeated.select(*[F.col(f"row.`{c}`") for c in documents.columns])
