"""Telling the language of a text by how well it compresses next to samples of each language.

For every language a zstandard dictionary is filled with raw sample text. A text
belongs to the language whose dictionary lets it be written in the fewest bytes.
Long texts are compressed piece by piece, so that the samples, and not what the
text itself said before, decide throughout.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopflow.llm.text_columns import TextFunction, with_text_columns

#: Answer for texts that have no letters.
UNDETERMINED = "und"

#: Sample text kept of each language, in bytes, and the most of it that one document gives.
DICTIONARY_BYTES = 32 << 10
DOCUMENT_CHARACTERS = 2000
#: So many times the sample text is drawn, so that chance does not leave a dictionary short.
SAMPLE_MARGIN = 4

#: Texts are compressed in pieces of this many bytes.
PIECE_BYTES = 1 << 10

#: A search thorough enough to find the short word endings and stems that tell languages apart.
SETTINGS = zstandard.ZstdCompressionParameters(
    strategy=zstandard.STRATEGY_LAZY2,
    window_log=17,
    hash_log=15,
    chain_log=15,
    search_log=3,
    min_match=4,
    target_length=32,
    write_content_size=False,
    write_dict_id=False,
)

#: Keeps small ASCII letters and all bytes of other letters; anything else separates words.
LETTERS = bytes(b if b >= 0x80 or chr(b).islower() else 0x20 for b in range(256))

#: The smallest relative gap between the two smallest sizes that counts as a decision.
MIN_MARGIN = 0.005


def letters(text: str) -> bytes:
    """The words of ``text`` in lower case, without digits and ASCII signs."""
    return b" ".join(text.lower().encode("utf-8", "replace").translate(LETTERS).split())


class CompressionClassifier:
    """Compares the compressed sizes of texts under one raw-content dictionary per language."""

    def __init__(self, samples: dict[str, bytes]):
        self.samples = samples

    @cached_property
    def compressors(self) -> dict[str, zstandard.ZstdCompressor]:
        made = {}
        for language, sample in sorted(self.samples.items()):
            dictionary = zstandard.ZstdCompressionDict(sample, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            dictionary.precompute_compress(compression_params=SETTINGS)
            made[language] = zstandard.ZstdCompressor(dict_data=dictionary, compression_params=SETTINGS)
        return made

    def __getstate__(self) -> dict:
        return {"samples": self.samples}

    def classify(self, text: str | None) -> tuple[str, float, bool]:
        """Language, score from 0 to 1, and whether the decision is too narrow to rely on.

        The score is the gap between the smallest size and the next, relative to
        the latter, and 1 when only one language is known. Ties go to the
        language first in order.
        """
        if not text or not any(map(str.isalpha, text)) or not self.samples:
            return UNDETERMINED, 0.0, True
        data = letters(text)
        pieces = [data[k : k + PIECE_BYTES] for k in range(0, len(data), PIECE_BYTES)]
        sizes = sorted((sum(len(c.compress(p)) for p in pieces), name) for name, c in self.compressors.items())
        (best, name), *others = sizes
        score = 1 - best / others[0][0] if others else 1.0
        return name, score, score < MIN_MARGIN


def learned_classifier(labelled: DataFrame) -> CompressionClassifier:
    """Dictionaries from ``text`` and ``lang`` of a bounded random sample of ``labelled``.

    Each language gives ``DICTIONARY_BYTES``, or all it has, from the start of
    documents chosen by a hash of their text. The chance of a text to be chosen
    follows from the letters in its language's distinct texts, so neither copies
    nor short texts leave a dictionary short. Rows without text or language are ignored.
    """
    usable = labelled.where("text is not null and lang is not null")
    head = F.substring("text", 1, DOCUMENT_CHARACTERS)
    size = F.octet_length(F.regexp_replace(head, r"[\x00-@\[-`{-\x7F]+", " "))
    texts = usable.select("lang", F.xxhash64("text", F.lit("sample")).alias("draw"), size.alias("size"))
    distinct = texts.groupBy("lang", "draw").agg(F.max("size").alias("size"))
    counts = {lang: n for lang, n in distinct.groupBy("lang").agg(F.sum("size")).collect()}
    if not counts:
        return CompressionClassifier({})
    share = F.lit(1.0)
    for lang, n in counts.items():
        share = F.when(F.col("lang") == lang, min(1.0, SAMPLE_MARGIN * DICTIONARY_BYTES / max(1, n))).otherwise(share)
    chance = F.pmod(F.xxhash64("text", F.lit("sample")), F.lit(1 << 30)) / float(1 << 30)
    rows = usable.where(chance < share).select("lang", head.alias("text"), chance.alias("order"))
    samples: dict[str, bytes] = dict.fromkeys(counts, b"")
    for lang, text, _ in sorted(rows.distinct().collect(), key=lambda r: (r["order"], r["text"])):
        if len(samples[lang]) < DICTIONARY_BYTES:
            samples[lang] += letters(text) + b" "
    return CompressionClassifier({lang: s[:DICTIONARY_BYTES] for lang, s in samples.items() if len(s) >= 8})


def identify_languages(
    df: DataFrame, classifier: CompressionClassifier, text: str = "text", keep: Sequence[str] | None = None
) -> DataFrame:
    """``df`` with ``lang_pred``, ``score`` (0 to 1) and ``rejected`` from the whole of each text.

    A text that is null or has no letter is ``und`` with score 0, and rejected;
    so is a text whose two best languages are closer than ``MIN_MARGIN``, which
    keeps its best language. Repeated rows stay; clashing columns are replaced.
    """
    shared = df.sparkSession.sparkContext.broadcast(classifier)

    def start() -> TextFunction:
        classify = shared.value.classify
        return lambda texts: list(zip(*map(classify, texts), strict=True))

    return with_text_columns(df, text, "lang_pred string, score double, rejected boolean", start, keep)


def held_out(doc_id: Column) -> Column:
    """A quarter of all documents, by their id, from which nothing is learned."""
    return F.pmod(F.crc32(doc_id.cast("string").cast("binary")), F.lit(4)) == 2


def language_report(documents: DataFrame) -> DataFrame:
    """The predicted language of every document, learned from three quarters of them."""
    classifier = learned_classifier(documents.where(~held_out(F.col("doc_id"))))
    predicted = identify_languages(documents, classifier, keep=["doc_id"])
    return predicted.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score", "rejected")
