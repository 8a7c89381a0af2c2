"""From raw documents to token ids: the stages that prepare a training corpus.

Each stage takes the documents that the one before kept, written as Parquet,
and every stage but the last returns the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.llm.bpe_codec import encode_texts
from shopflow.llm.language_id import identify_languages, learned_classifier
from shopflow.llm.mixing import mixed_documents
from shopflow.llm.queries import repeating_weights, tokenizer_file
from shopflow.llm.secret_scan import redact_texts
from shopflow.llm.simhash import near_duplicates
from shopflow.session import scratch_path


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without letters and those that no language fits better than the others.

    When no document names its language there is nothing to compare with, and all that have letters stay.
    """
    classifier = learned_classifier(docs)
    if not classifier.samples:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    known = identify_languages(docs, classifier)
    return known.where(~F.col("rejected")).select(docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first row of each group of near duplicates, whether its id is missing, repeated or neither.

    Rows are told apart by a key that is stored with them, so that it stays the same each time they are read.
    """
    path = scratch_path(spark, "corpus-keyed-rows")
    docs.withColumn("row_key", F.monotonically_increasing_id()).write.parquet(path)
    keyed = spark.read.parquet(path)
    first = near_duplicates(keyed, "row_key").where("row_key = component_id").select("row_key")
    return keyed.join(first, "row_key", "left_semi").select(docs.columns)


def without_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put a mark in the place of credentials, encoded ones included; every document stays."""
    return redact_texts(docs).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or thin out the documents of each source to meet its share of the mix."""
    return mixed_documents(docs, repeating_weights()).withColumn("n_chars", F.length("text").cast("long"))


def encoded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of every document of the mix."""
    return encode_texts(docs, tokenizer_file("word_bpe_49k.json"), keep=["doc_id", "lang", "source"])


STAGES = [
    ("language", known_language),
    ("near duplicates", one_of_each_group),
    ("secrets", without_secrets),
    ("mix", mixed),
    ("token ids", encoded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents in ``sf_dir``, each written to the shared scratch folder and read again."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        path = scratch_path(spark, f"corpus-{name.replace(' ', '-')}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
