"""The corpus jobs over a data folder, with their production parameters."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.llm import (
    bpe_codec,
    hard_negatives,
    language_id,
    license_scan,
    mixing,
    neighbours,
    secret_scan,
    simhash,
    top_products,
    vector_codes,
    vector_links,
)
from shopflow.llm import token_counts as tokens


def repeating_weights() -> Column:
    """Sources weigh 1, 2, 3, 1, 2, 3 and so on in the order of their names."""
    return F.col("source_rank") % 3 + 1


def tokenizer_file(name: str) -> str:
    """A file of the folder that the environment variable ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The length of every document in bytes and tokens, and whether it is over 512 tokens."""
    return tokens.count_tokens(documents(spark, data_dir), tokenizer_file("byte_bpe_50k.json"), keep=["doc_id"])


def encoded_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts and digests of every document's ids and of the text they decode to."""
    return bpe_codec.encode_and_digest(documents(spark, data_dir), tokenizer_file("word_bpe_49k.json"), keep=["doc_id"])


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix by source weights takes."""
    return mixing.mix_report(documents(spark, data_dir), repeating_weights())


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's fingerprint and its group of near duplicates."""
    return simhash.fingerprint_report(documents(spark, data_dir))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from the labels of three quarters of them."""
    return language_id.language_report(documents(spark, data_dir))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """The credentials in every document, encoded ones included."""
    return secret_scan.scan_texts(documents(spark, data_dir), keep=["doc_id"])


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """The license notices in every document."""
    return license_scan.scan_licenses(documents(spark, data_dir), keep=["doc_id"])


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    return neighbours.nearest(vectors, vectors.where("vec_id % 100 = 0"))


def similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and groups of vectors that share a label and are nearly the same."""
    return vector_links.linked_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"), min_cosine=0.93)


def highest_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty vectors with the highest inner product with every twentieth one."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    return top_products.top_products(vectors, vectors.where("vec_id % 20 = 0"))


def mined_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hard negatives of every hundredth vector; every seventh one counts as the next of the ten labels."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    labelled = vectors.withColumn("label", label)
    return hard_negatives.hard_negatives(labelled, labelled.where("vec_id % 100 = 0"))


def vector_codebook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every vector as a code of sixteen codebook entries, with its error."""
    return vector_codes.compressed(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
