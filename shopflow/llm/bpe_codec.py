"""Encoding texts to token ids, and ids back to text, with a word-level BPE vocabulary.

Such a vocabulary lower-cases text, drops white space and ends each word in a
marker. All new words of a batch are merged together in numpy rounds (see
:mod:`shopflow.llm.bpe_vocabulary`); words seen before are looked up.
"""

from __future__ import annotations

import hashlib
import unicodedata
from collections.abc import Iterable, Sequence

import numpy as np
import regex
from pyspark.sql import DataFrame
from tokenizers import Regex, normalizers, pre_tokenizers

from shopflow.llm.bpe_vocabulary import Vocabulary, read_vocabulary
from shopflow.llm.text_columns import TextFunction, with_text_columns

#: The words of a text: contractions, letters, single digits, signs; white space is dropped.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")

#: Pieces of text whose ids a worker remembers; it starts anew beyond that.
REMEMBERED_PIECES = 300_000


#: The same words cut by the tokenizers library, whose Unicode tables are newer than Python's.
NEW_LETTERS = pre_tokenizers.Split(Regex(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+"), "removed", invert=True)


def words_of(piece: str) -> list[str]:
    """The words of a piece of normalized text; characters unknown to Python are left to the library."""
    if piece.isascii() or all(unicodedata.category(c) != "Cn" for c in piece):
        return WORDS.findall(piece)
    return [w for w, _ in NEW_LETTERS.pre_tokenize_str(normalizers.Lowercase().normalize_str(piece))]


def normalized(text: str) -> str:
    """Composed and lower-cased letter by letter, without the special form of a final sigma."""
    return unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()


class WordCodec:
    """Encodes and decodes texts; ids travel as little-endian unsigned 32-bit integers."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.pieces: dict[str, bytes] = {}
        specials = sorted(vocabulary.specials, key=len, reverse=True)
        self.special = regex.compile(f"({'|'.join(map(regex.escape, specials))})" if specials else r"(?!)")
        self.special_ids = {s: np.array([k], "<u4").tobytes() for s, k in vocabulary.specials.items()}

    def learn(self, pieces: set[str]) -> None:
        """Ids of ``pieces`` of normalized text that end at spaces."""
        cut = {p: words_of(p) for p in pieces}
        words = list({w for found in cut.values() for w in found})
        merged = self.vocabulary.merge([w.encode("utf-8", "replace") for w in words])
        ids = {w: x.tobytes() for w, x in zip(words, merged, strict=True)}
        for piece, found in cut.items():
            self.pieces[piece] = b"".join(map(ids.__getitem__, found))

    def encode(self, texts: Iterable[str | None]) -> list[bytes]:
        """The ids of each text; special strings keep their own ids, a null has none."""
        cut = [
            [s if k % 2 else normalized(s).split(" ") for k, s in enumerate(self.special.split(t or ""))]
            for t in texts
        ]
        if len(self.pieces) > REMEMBERED_PIECES:
            self.pieces = {}
        self.learn({p for parts in cut for pieces in parts[::2] for p in pieces} - self.pieces.keys())
        return [
            b"".join(
                self.special_ids[part] if k % 2 else b"".join(map(self.pieces.__getitem__, part))
                for k, part in enumerate(parts)
            )
            for parts in cut
        ]

    def decode(self, ids: bytes) -> str:
        """The token strings of ``ids``, special ones too, joined by spaces."""
        return " ".join(map(self.vocabulary.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


#: One codec per worker process and vocabulary, so that tasks share what was learned.
_codecs: dict[int, WordCodec] = {}


def _with_codec(df: DataFrame, tokenizer_file: str, text: str, columns: str, row, keep) -> DataFrame:
    """Columns made by ``row(codec, ids)`` from the ids of each text."""
    shared = df.sparkSession.sparkContext.broadcast(read_vocabulary(df.sparkSession, tokenizer_file))

    def start() -> TextFunction:
        codec = _codecs.setdefault(id(shared.value), WordCodec(shared.value))
        return lambda texts: list(zip(*(row(codec, ids) for ids in codec.encode(texts)), strict=True))

    return with_text_columns(df, text, columns, start, keep)


def encode_texts(
    df: DataFrame, tokenizer_file: str, text: str = "text", keep: Sequence[str] | None = None
) -> DataFrame:
    """``df`` with ``token_ids``, the ids of the column ``text``.

    ``tokenizer_file`` is a word-level BPE in the ``tokenizers`` JSON format. A
    null or empty text has no ids. Repeated rows stay; a column of ``df`` with
    the name of the new one is replaced.
    """
    return _with_codec(
        df, tokenizer_file, text, "token_ids array<int>", lambda _, ids: (np.frombuffer(ids, "<i4"),), keep
    )


def encode_and_digest(
    df: DataFrame, tokenizer_file: str, text: str = "text", keep: Sequence[str] | None = None
) -> DataFrame:
    """``df`` with ``n_tokens`` and the SHA-256 digests of its ids and of the text they decode to.

    Digests let two encodings of a large corpus be compared without storing
    either. ``ids_sha256`` covers the ids as little-endian unsigned 32-bit
    integers, ``decoded_sha256`` the decoded text in UTF-8. Nulls, repeated
    rows and clashing names are handled as in :func:`encode_texts`.
    """

    def row(codec: WordCodec, ids: bytes) -> tuple[int, str, str]:
        decoded = codec.decode(ids).encode()
        return len(ids) // 4, hashlib.sha256(ids).hexdigest(), hashlib.sha256(decoded).hexdigest()

    columns = "n_tokens long, ids_sha256 string, decoded_sha256 string"
    return _with_codec(df, tokenizer_file, text, columns, row, keep)
