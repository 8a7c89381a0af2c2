"""Byte-pair vocabularies read from tokenizer files, and merging many words at once.

Each round looks at the symbols of all unfinished words in one flat array,
finds the rank of every adjacent pair by binary search over the sorted pair
keys, and applies each word's lowest-ranked merge wherever it occurs. A
vocabulary in which every merge makes another token gives the same result as
merging one pair at a time.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

import numpy as np
from pyspark.sql import SparkSession

#: Symbols merged together in one flat array.
FLAT_SYMBOLS = 1 << 20

NO_RANK = np.iinfo(np.int64).max


def byte_characters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies.

    Printable Latin-1 bytes stand for themselves; the others follow from U+0100 on.
    """
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = iter(range(0x100, 0x200))
    return [chr(b) if b in set(plain) else chr(next(others)) for b in range(256)]


@dataclass(frozen=True)
class Vocabulary:
    """Token strings by id, the sorted pair keys with their ranks and products, and special strings by id."""

    tokens: list[str]
    pair_keys: np.ndarray
    pair_ranks: np.ndarray
    pair_products: np.ndarray
    byte_ids: np.ndarray
    last_byte_ids: np.ndarray
    specials: dict[str, int]

    def merge(self, words: list[bytes]) -> list[np.ndarray]:
        """Token ids of each word; a word is merged on its own, and an empty one has none."""
        out: list[np.ndarray] = []
        start = 0
        while start < len(words):
            end, size = start, 0
            while end < len(words) and (end == start or size + len(words[end]) <= FLAT_SYMBOLS):
                size += len(words[end])
                end += 1
            out += self._merge_flat(words[start:end])
            start = end
        return out

    def _merge_flat(self, words: list[bytes]) -> list[np.ndarray]:
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        data = np.frombuffer(b"".join(words), np.uint8)
        symbols = self.byte_ids[data]
        ends = np.cumsum(lengths)
        filled = lengths > 0
        symbols[ends[filled] - 1] = self.last_byte_ids[data[ends[filled] - 1]]
        word = np.repeat(np.arange(len(words)), lengths)
        done_word, done_symbol = [], []
        while len(symbols):
            ranks, products = self._pairs(symbols, word)
            starts = np.flatnonzero(np.diff(word, prepend=-1))
            lowest = np.minimum.reduceat(ranks, starts)
            sizes = np.diff(starts, append=len(word))
            active = np.repeat(lowest != NO_RANK, sizes)
            done_word.append(word[~active])
            done_symbol.append(symbols[~active])
            hit = active & (ranks == np.repeat(lowest, sizes))
            hit = self._without_overlaps(hit)
            symbols = np.where(hit, products, symbols)
            stay = active.copy()
            stay[1:] &= ~hit[:-1]
            symbols, word = symbols[stay], word[stay]
        all_words = np.concatenate([*done_word, np.zeros(0, np.int64)])
        order = np.argsort(all_words, kind="stable")
        ids = np.concatenate([*done_symbol, np.zeros(0, np.int64)])[order].astype("<u4")
        return np.split(ids, np.cumsum(np.bincount(all_words, minlength=len(words)))[:-1])

    def _pairs(self, symbols: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each symbol, the rank and product of its pair with the next symbol of the same word."""
        ranks, products = np.full(len(symbols), NO_RANK), np.zeros(len(symbols), np.int64)
        keys = (symbols[:-1] << 32) | symbols[1:]
        at = np.minimum(np.searchsorted(self.pair_keys, keys), len(self.pair_keys) - 1)
        known = (self.pair_keys[at] == keys) & (word[:-1] == word[1:])
        ranks[:-1][known] = self.pair_ranks[at[known]]
        products[:-1][known] = self.pair_products[at[known]]
        return ranks, products

    @staticmethod
    def _without_overlaps(hit: np.ndarray) -> np.ndarray:
        """Of hits that follow each other directly (``aaa``), every second one from the left goes."""
        at = np.flatnonzero(hit)
        run_starts = np.flatnonzero(np.diff(at, prepend=-2) != 1)
        offset = np.arange(len(at)) - np.repeat(run_starts, np.diff(run_starts, append=len(at)))
        kept = np.zeros_like(hit)
        kept[at[offset % 2 == 0]] = True
        return kept


def read_vocabulary(spark: SparkSession, path: str) -> Vocabulary:
    """The byte-level BPE vocabulary of a ``tokenizers`` JSON file (``path`` may be on any file system)."""
    if "://" in path:
        text = spark.read.text(path, wholetext=True).first()[0]
    else:
        with open(path, encoding="utf-8") as file:
            text = file.read()
    return parse_vocabulary(text)


def parse_vocabulary(text: str) -> Vocabulary:
    """The vocabulary in the text of a ``tokenizers`` JSON file."""
    content = json.loads(text)
    model = content["model"]
    ids: dict[str, int] = model["vocab"]
    specials = {t["content"]: t["id"] for t in content["added_tokens"]}
    tokens = [""] * (1 + max([*ids.values(), *specials.values()]))
    for token, k in [*ids.items(), *specials.items()]:
        tokens[k] = token
    merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
    left, right, product = (
        np.array([ids[token] for token in column], np.int64)
        for column in ([a for a, _ in merges], [b for _, b in merges], [a + b for a, b in merges])
    )
    keys = (left << 32) | right
    order = np.argsort(keys)
    suffix = model.get("end_of_word_suffix") or ""
    letters = byte_characters()
    return Vocabulary(
        tokens=tokens,
        pair_keys=keys[order],
        pair_ranks=order.astype(np.int64),
        pair_products=product[order],
        byte_ids=np.array([ids[c] for c in letters], np.int64),
        last_byte_ids=np.array([ids[c + suffix] for c in letters], np.int64),
        specials=specials,
    )
