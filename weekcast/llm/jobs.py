"""Runnable jobs (spark, base folder) -> DataFrame over the documents, pages and embeddings of a folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from weekcast.llm import mixing, near_text, packing, page_text, phrases, pieces, prefix_trie, repeats, secret_scan, toxicity, vector_dedup, vector_search

PIECE_MODEL = "piece_bpe_32k.model"


def table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base.rstrip('/')}/{name}.parquet")


def piece_model() -> str:
    """Path of the SentencePiece model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL)


def main_texts(spark: SparkSession, base: str) -> DataFrame:
    """The article of every page."""
    return page_text.extract_pages(table(spark, base, "pages"))


def nearest_vectors(spark: SparkSession, base: str) -> DataFrame:
    """The 20 best partners by integer inner product of every vector whose id is divisible by 20."""
    return vector_search.top_k(table(spark, base, "embeddings"), F.col("vec_id") % 20 == 0, k=20, scale=64)


def toxic_documents(spark: SparkSession, base: str) -> DataFrame:
    """Toxicity of every document by the classifier chain."""
    docs = table(spark, base, "documents")
    return toxicity.score_documents(docs, toxicity.learn_chain(docs, table(spark, base, "labels")))


def secrets(spark: SparkSession, base: str) -> DataFrame:
    """Secrets of every document."""
    return secret_scan.find_secrets(table(spark, base, "documents"))


def source_mix(spark: SparkSession, base: str) -> DataFrame:
    """Words that the mix takes of every document."""
    return mixing.mix_plan(table(spark, base, "documents"))


def near_duplicate_vectors(spark: SparkSession, base: str) -> DataFrame:
    """Links and components of vectors of one label with a cosine of at least 0.93."""
    return vector_dedup.near_vectors(table(spark, base, "embeddings"))


def near_duplicate_texts(spark: SparkSession, base: str) -> DataFrame:
    """Components of documents whose shingle sets are alike."""
    return near_text.near_duplicates(table(spark, base, "documents"))


def piece_ids(spark: SparkSession, base: str) -> DataFrame:
    """SentencePiece ids of every document."""
    return pieces.encode_texts(table(spark, base, "documents"), piece_model())


def packed_ids(spark: SparkSession, base: str) -> DataFrame:
    """Token ids of all documents in packed matrices."""
    return packing.pack_texts(table(spark, base, "documents"), piece_model())


def collocations(spark: SparkSession, base: str) -> DataFrame:
    """The 2,000 strongest phrases of two or three words per language."""
    return phrases.collocations(table(spark, base, "documents"))


def conversation_trie(spark: SparkSession, base: str) -> DataFrame:
    """Every shared beginning of conversations with the totals of its subtree."""
    return prefix_trie.prefix_trie(table(spark, base, "conversations"))


def repeated_passages(spark: SparkSession, base: str) -> DataFrame:
    """What is left of every document without passages of 35 or more words that occur more than once."""
    return repeats.without_repeats(table(spark, base, "documents")).drop("kept")
