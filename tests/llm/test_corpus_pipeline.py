"""The stages from raw documents to token ids on small made-up documents."""

import base64
import os
import random
from collections import Counter

import numpy as np
import pytest

import corpus_pipeline
from shopflow.llm.bpe_codec import WordCodec
from shopflow.llm.bpe_vocabulary import read_vocabulary

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


def test_one_row_of_each_group_stays_whatever_its_id(spark):
    rng = random.Random(11)
    texts = [" ".join(rng.choices([f"word{i}" for i in range(500)], k=80)) for _ in range(6)]
    ids = [None, None, 7, 7, 8, 9]
    rows = [(i, t, "en", None, len(t)) for i, t in zip(ids, texts, strict=True)]
    docs = spark.createDataFrame([*rows, *rows, rows[4], (3, texts[5], None, "a", None)], COLUMNS)
    kept = corpus_pipeline.one_of_each_group(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted((r["text"], r["doc_id"] or 0) for r in kept.collect()) == sorted((t, i or 0) for i, t in zip(ids, texts, strict=True))


def test_documents_stay_when_none_names_its_language(spark):
    rows = [(1, "some words", None, "a", 10), (None, "des mots é", None, None, 10), (3, "12 !", None, "a", 4), (4, None, None, "a", None)]
    kept = corpus_pipeline.known_language(spark, spark.createDataFrame(rows, COLUMNS), "")
    assert sorted(r["text"] for r in kept.collect()) == ["des mots é", "some words"]


def test_secrets_are_marked_and_every_document_stays(spark):
    # Made-up credentials.
    open_secret, hidden = "password=hunter2secret", base64.b64encode(b"my password=hunter2secret").decode()
    rows = [(1, f"a {open_secret} b", "en", "a", 0), (1, f"a {hidden} b", None, None, None), (None, None, "en", "a", 3), (2, "", None, "a", 0)]
    kept = corpus_pipeline.without_secrets(spark, spark.createDataFrame(rows, COLUMNS), "")
    found = Counter((r["text"], r["n_chars"]) for r in kept.collect())
    assert found == {("", 0): 1, (None, None): 1, ("a [secret] b", 12): 2}


def test_the_mix_holds_whole_documents(spark):
    rows = [(None, f"{i} some words", "en", "ab"[i % 2], 5) for i in range(60)]
    kept = corpus_pipeline.mixed(spark, spark.createDataFrame(rows, COLUMNS), "").collect()
    assert {r["text"] for r in kept} <= {r[1] for r in rows}
    assert all(r["n_chars"] == len(r["text"]) for r in kept)
    assert sum(r["source"] == "b" for r in kept) == 40


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")
def test_all_stages_in_a_row(spark, tmp_path):
    rng = random.Random(12)
    words = {"en": ["the", "house", "window", "through", "which"], "de": ["das", "fenster", "durch", "welches", "haus"]}
    rows = [(i, " ".join(rng.choices(words[lang], k=60)), lang, "a", 9) for i in range(40) for lang in words]
    spark.createDataFrame([*rows, *rows[:10], (None, "1 2 3", None, "a", 5)], COLUMNS).write.parquet(f"{tmp_path}/documents.parquet")
    found = corpus_pipeline.run(spark, str(tmp_path)).collect()
    codec = WordCodec(read_vocabulary(spark, corpus_pipeline.tokenizer_file("word_bpe_49k.json")))
    texts = [codec.decode(np.array(r["token_ids"], "<u4").tobytes()).strip() for r in found]
    assert len(set(texts)) == len(texts) == len(rows)
