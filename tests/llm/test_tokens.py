"""Token counts and ids against the tokenizers library."""

import hashlib
import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from shopflow.llm import bpe_codec, token_counts
from shopflow.llm.bpe_vocabulary import parse_vocabulary

ALPHABET = "ab tTs'  \n\r\t\x0b\x85\xa0　\x1c\x1féé́ñ¼²٣ⅷ1234!?.漢字かなΣςİß😀‍🏽_aaaa"


def tokenizer_file(name):
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, name)


def texts():
    rng = random.Random(3)
    alphabet = [*ALPHABET, "<|endoftext|>", "<|startoftext|>"]
    made = ["".join(rng.choices(alphabet, k=rng.randrange(60))) for _ in range(1500)]
    anywhere = [*range(32, 0xD800), *range(0xE000, 0x1F000)]
    made += ["".join(map(chr, rng.choices(anywhere, k=20))) for _ in range(500)]
    return [*made, "", " lead", "trail  ", "a" * 3000, "ab" * 3000 + " x", "<|EndOfText|>", "ΑΣ ΟΔΟΣ"]


def test_counts_equal_the_library(spark):
    path = tokenizer_file("byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    rows = [(i, t, "old") for i, t in enumerate([*texts(), None])]
    table = spark.createDataFrame(rows, "doc_id long, text string, n_tokens string")
    found = {r["doc_id"]: r for r in token_counts.count_tokens(table, path).collect()}
    for i, text, _ in rows:
        want = len(library.encode(text or "", add_special_tokens=False).ids)
        assert (found[i]["n_tokens"], found[i]["n_bytes"]) == (want, len((text or "").encode())), repr(text)
        assert found[i]["over_limit"] == (want > 512)


def test_proven_tokens_encode_as_themselves():
    path = tokenizer_file("byte_bpe_50k.json")
    with open(path, encoding="utf-8") as file:
        whole = token_counts.whole_tokens(parse_vocabulary(file.read()))
    library = Tokenizer.from_file(path)
    # A string of several pre-tokens cannot be met as one, so it is not asked about.
    alone = [w for w in sorted(whole)[::50] if token_counts.PRE_TOKENS.findall(w) == [w]]
    assert len(alone) > 500
    assert all(len(library.encode(w, add_special_tokens=False).ids) == 1 for w in alone)


def test_ids_and_decoded_text_equal_the_library(spark):
    path = tokenizer_file("word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    rows = list(enumerate([*texts(), None]))
    table = spark.createDataFrame(rows, "doc_id long, text string")
    ids = dict(bpe_codec.encode_texts(table, path, keep=["doc_id"]).collect())
    digests = {r["doc_id"]: r for r in bpe_codec.encode_and_digest(table, path, keep=["doc_id"]).collect()}
    for i, text in rows:
        want = library.encode(text or "", add_special_tokens=False).ids
        decoded = library.decode(want, skip_special_tokens=False)
        assert ids[i] == want, repr(text)
        assert digests[i]["ids_sha256"] == hashlib.sha256(np.array(want, "<u4").tobytes()).hexdigest()
        assert digests[i]["decoded_sha256"] == hashlib.sha256(decoded.encode()).hexdigest()


def test_empty_table(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert token_counts.count_tokens(empty, tokenizer_file("byte_bpe_50k.json")).collect() == []
    assert bpe_codec.encode_texts(empty, tokenizer_file("word_bpe_49k.json")).collect() == []
