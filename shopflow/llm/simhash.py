"""Near-duplicate documents by SimHash fingerprints that differ in few bits.

A fingerprint is cut into segments, and the number of set bits in each is a
coordinate. Two fingerprints that differ in ``d`` bits lie at most ``d`` apart
in these coordinates by Manhattan distance, so a grid join of nearby cells
finds every pair within the bit distance; each candidate is then compared bit
by bit. Documents with equal fingerprints are joined once, as a class.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopflow.llm.components import connected_components
from shopflow.llm.text_columns import TextFunction, with_text_columns
from shopflow.session import checkpoint_dir

BITS = 64
SEGMENT_BITS = 4
HASH_SEED = 42

#: Every eighth bit: adding up to 255 words masked by it counts bits in separate bytes.
BYTE_ONES = np.uint64(0x0101010101010101)


def fingerprint(text: str | None, shingle_words: int) -> int:
    """The SimHash of a text's word shingles as a signed 64-bit integer.

    ASCII capitals are lowered and words end at ASCII white space. A text with
    fewer words than a shingle is one shingle; one without words has 0.
    """
    words = text.encode("utf-8", "replace").lower().split() if text else []
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    last = ends[shingle_words - 1 :].tolist() or [len(joined)]
    first = [0, *(ends[: len(last) - 1] + 1).tolist()]
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[i:j], HASH_SEED) for i, j in zip(first, last, strict=True)), np.uint64, len(last))
    counts = np.zeros((8, 8), np.int64)
    for start in range(0, len(hashes), 255):
        part = hashes[start : start + 255]
        for shift in range(8):
            counts[shift] += np.add.reduce((part >> np.uint64(shift)) & BYTE_ONES).reshape(1).view(np.uint8)
    # counts[shift, byte] belongs to bit 8 * byte + shift
    majority = (2 * counts.T > len(hashes)).reshape(-1)
    return int(np.packbits(majority, bitorder="little").view("<i8")[0])


def fingerprints(
    df: DataFrame, shingle_words: int, text: str = "text", keep: Sequence[str] | None = None
) -> DataFrame:
    """``df`` with ``simhash`` (signed 64-bit), computed from the whole of each text; null counts as empty."""

    def start() -> TextFunction:
        return lambda texts: [[fingerprint(t, shingle_words) for t in texts]]

    return with_text_columns(df, text, "simhash long", start, keep)


def segment_counts(code: Column) -> Column:
    """The number of set bits of each four-bit segment, in the same four bits of the result."""
    ones = F.lit(0x1111111111111111)
    first, *others = (F.shiftrightunsigned(code, k).bitwiseAND(ones) for k in range(SEGMENT_BITS))
    return sum(others, first)


def moved(cells: Column, step: int) -> Column:
    """Each of an array of cells, one step further."""
    return F.transform(cells, lambda cell: cell + F.lit(step))


def close_pairs(codes: DataFrame, max_bits: int) -> DataFrame:
    """Pairs ``a < b`` of rows of ``codes`` (``id``, ``simhash``, both distinct) at most ``max_bits`` bits apart.

    For a distance of ``2 r`` or ``2 r - 1``, both rows enter every cell within
    ``r`` steps of their own: cells of close rows then have a cell in common.
    """
    steps = [1 << s for s in range(0, BITS, SEGMENT_BITS)]
    cells = F.array(segment_counts(F.col("simhash")))
    for _ in range((max_bits + 1) // 2):
        around = [moved(cells, step) for s in steps for step in (s, -s)]
        cells = F.array_distinct(F.concat(cells, *around))
    placed = codes.select("id", "simhash", F.explode(cells).alias("cell"))
    left, right = placed.alias("l"), placed.alias("r")
    near = F.bit_count(F.col("l.simhash").bitwiseXOR(F.col("r.simhash"))) <= max_bits
    met = left.join(right, (F.col("l.cell") == F.col("r.cell")) & (F.col("l.id") < F.col("r.id")) & near)
    return met.select(F.col("l.id").alias("a"), F.col("r.id").alias("b")).distinct()


def near_duplicates(
    df: DataFrame, id_column: str, text: str = "text", shingle_words: int = 3, max_bits: int = 2
) -> DataFrame:
    """``id_column``, ``simhash`` and ``component_id`` (smallest id reachable over close fingerprints) per row.

    Null and empty texts have the fingerprint 0 and are alike. Rows that repeat
    an id each stay, with their own text's group; rows without an id stay with
    the group of their text, which is null if no row of the group has an id.
    Other columns are ignored.
    """
    checkpoint_dir(df.sparkSession)
    coded = fingerprints(df.select(F.col(id_column).alias("__id"), F.col(text).alias("text")), shingle_words, keep=["__id"])
    coded = coded.checkpoint()
    classes = coded.groupBy("simhash").agg(F.min("__id").alias("id")).checkpoint()
    components = connected_components(close_pairs(classes.where("id is not null"), max_bits))
    named = classes.join(components, classes["id"] == components["node"], "left").select(
        "simhash", F.coalesce("component", "id").alias("component_id")
    )
    return coded.join(named, "simhash").select(F.col("__id").alias(id_column), "simhash", "component_id")


def fingerprint_report(df: DataFrame) -> DataFrame:
    """Document groups with the fingerprint as 16 lowercase hexadecimal digits."""
    groups = near_duplicates(df, "doc_id")
    return groups.select("doc_id", F.lower(F.lpad(F.hex("simhash"), 16, "0")).alias("fingerprint"), "component_id")
