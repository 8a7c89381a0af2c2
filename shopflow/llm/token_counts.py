"""Exact token counts of texts without encoding most of their words.

A vocabulary string that encodes alone as one token can be counted as one
wherever it stands as a whole pre-token. Which strings those are is proven
once, on the driver, by merging the whole vocabulary; tasks then merge only
the pre-tokens that are not among them.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.llm.bpe_vocabulary import Vocabulary, byte_characters, read_vocabulary
from shopflow.llm.text_columns import TextFunction, with_text_columns

#: How byte-level tokenizers cut a text before merging: contractions, words, numbers, signs, white space.
PRE_TOKENS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")

#: Pieces of text whose counts a worker remembers; it starts anew beyond that.
REMEMBERED_PIECES = 400_000

#: Marks a piece whose tokens depend on its neighbours; large enough to show in any sum.
DEPENDS_ON_NEIGHBOURS = -(1 << 50)


def whole_tokens(vocabulary: Vocabulary) -> frozenset[str]:
    """The vocabulary strings that, as a pre-token of their own, encode as exactly one token."""
    to_byte = {c: b for b, c in enumerate(byte_characters())}
    special = set(vocabulary.specials.values())
    strings = [bytes(map(to_byte.__getitem__, t)) for k, t in enumerate(vocabulary.tokens) if k not in special]
    proven = (s for s, ids in zip(strings, vocabulary.merge(strings), strict=True) if len(ids) == 1)
    decoded = (s.decode("utf-8", "replace") for s in proven)
    return frozenset(s for s in decoded if "�" not in s)


class TokenCounter:
    """Counts the tokens of texts, remembering the counts of pieces between single spaces.

    A single space between two other characters always starts a new pre-token,
    so the pieces between such spaces can be counted apart. A text that has
    longer white space around a space is cut into pre-tokens as a whole.
    """

    def __init__(self, vocabulary: Vocabulary, whole: frozenset[str]):
        self.vocabulary, self.whole = vocabulary, whole
        self.pieces: dict[str, int] = {}
        self.special = regex.compile("|".join(map(regex.escape, sorted(vocabulary.specials, key=len, reverse=True))) or r"(?!)")

    def merged_counts(self, strings: list[str]) -> dict[str, int]:
        """Token counts of distinct pre-tokens; only those not proven whole are merged."""
        rest = [s for s in strings if s not in self.whole]
        merged = self.vocabulary.merge([s.encode("utf-8", "replace") for s in rest])
        return dict.fromkeys(strings, 1) | {s: len(ids) for s, ids in zip(rest, merged, strict=True)}

    def learn(self, pieces: set[str]) -> None:
        """Counts of ``pieces``, each standing after a space."""
        cut = {p: PRE_TOKENS.findall(" " + p) for p in pieces}
        counts = self.merged_counts(list({t for tokens in cut.values() for t in tokens}))
        for piece, tokens in cut.items():
            alone = piece and not piece[0].isspace() and not piece[-1].isspace()
            self.pieces[piece] = sum(map(counts.__getitem__, tokens)) if alone else DEPENDS_ON_NEIGHBOURS

    def count(self, texts: list[str | None]) -> list[int]:
        """The number of tokens of each text; a null counts as empty."""
        segments = [self.special.split(t) if t else [] for t in texts]
        # A leading space would join the first word, so the first piece of a segment is counted apart.
        cut = [[s.split(" ") for s in parts if s] for parts in segments]
        if len(self.pieces) > REMEMBERED_PIECES:
            self.pieces = {}
        unknown = {p for parts in cut for pieces in parts for p in pieces[1:]} - self.pieces.keys()
        self.learn(unknown)
        totals = np.zeros(len(texts), np.int64)
        leftover: list[tuple[int, list[str]]] = []
        for k, (parts, pieces_of) in enumerate(zip(segments, cut, strict=True)):
            totals[k] = max(0, len(parts) - 1)
            for segment, pieces in zip(filter(None, parts), pieces_of, strict=True):
                first = pieces[0]
                total = sum(map(self.pieces.__getitem__, pieces[1:]))
                if total < 0 or not first or first[-1].isspace():
                    leftover.append((k, PRE_TOKENS.findall(segment)))
                else:
                    totals[k] += total
                    leftover.append((k, PRE_TOKENS.findall(first)))
        counts = self.merged_counts(list({t for _, tokens in leftover for t in tokens}))
        for k, tokens in leftover:
            totals[k] += sum(map(counts.__getitem__, tokens))
        return totals.tolist()


#: One counter per worker process and vocabulary, so that tasks share what was learned.
_counters: dict[int, TokenCounter] = {}


def count_tokens(
    df: DataFrame, tokenizer_file: str, text: str = "text", limit: int = 512, keep: Sequence[str] | None = None
) -> DataFrame:
    """``df`` with ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens).

    ``tokenizer_file`` is a byte-level BPE in the ``tokenizers`` JSON format.
    Special strings inside a text count as one token each; none are added.
    A null or empty text has 0 bytes and 0 tokens. Repeated rows stay; columns
    of ``df`` with the names of the new ones are replaced.
    """
    spark = df.sparkSession
    vocabulary = read_vocabulary(spark, tokenizer_file)
    shared = spark.sparkContext.broadcast((vocabulary, whole_tokens(vocabulary)))

    def start() -> TextFunction:
        counter = _counters.setdefault(id(shared.value[0]), TokenCounter(*shared.value))
        return lambda texts: ([len(t.encode("utf-8", "replace")) if t else 0 for t in texts], counter.count(texts))

    counted = with_text_columns(df, text, "n_bytes long, n_tokens long", start, keep)
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
