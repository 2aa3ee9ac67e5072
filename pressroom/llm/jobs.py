"""Corpus jobs of ``(spark, tables_folder)``: read the tables, apply an operator with production settings."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pressroom.llm import (
    best_fit,
    decontaminate,
    language,
    licenses,
    mixing,
    packed_ids,
    personal_data,
    sharding,
    shingle_join,
    token_counts,
    vector_codes,
    vector_search,
)
from pressroom.sources.store import SnapshotWriter


def _documents(spark: SparkSession, tables: str) -> DataFrame:
    return spark.read.parquet(f"{tables}/documents.parquet")


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that ``TOKENIZER_DIR`` names on every machine."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def pack_documents(spark: SparkSession, tables: str) -> DataFrame:
    """The place of every document's tokens in training sequences of 2048."""
    return best_fit.pack_documents(_documents(spark, tables), tokenizer_file("word_bpe_49k.json"))


def packed_matrices(spark: SparkSession, tables: str) -> DataFrame:
    """Token-id rows of 2048 with their segment bounds."""
    return packed_ids.packed_matrices(_documents(spark, tables), tokenizer_file("byte_bpe_50k.json"), end_id=50_256)


def count_tokens(spark: SparkSession, tables: str) -> DataFrame:
    """Bytes and tokens of every document."""
    return token_counts.count_tokens(_documents(spark, tables), tokenizer_file("byte_bpe_50k.json"))


def nearest_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """The five vectors closest to every fiftieth one."""
    embeddings = spark.read.parquet(f"{tables}/embeddings.parquet")
    return vector_search.nearest(embeddings, F.col("vec_id") % 50 == 0)


def identify_languages(spark: SparkSession, tables: str) -> DataFrame:
    """The language of every document."""
    return language.identify(_documents(spark, tables))


def find_leaks(spark: SparkSession, tables: str) -> DataFrame:
    """Benchmark items that documents hold."""
    return decontaminate.find_leaks(_documents(spark, tables), spark.read.parquet(f"{tables}/benchmark.parquet"))


def near_copies(spark: SparkSession, tables: str) -> DataFrame:
    """Components of documents that share nine tenths of their three-word shingles."""
    return shingle_join.near_copies(_documents(spark, tables), width=3, percent=90)


def find_personal_data(spark: SparkSession, tables: str) -> DataFrame:
    """Places of personal data in every document."""
    return personal_data.find_spans(_documents(spark, tables))


def assign_shards(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's place in 24 shards of near-equal size, by a newly stored slot map."""
    return sharding.assign(_documents(spark, tables), 24, SnapshotWriter(spark).path("slot_map"))


def find_licenses(spark: SparkSession, tables: str) -> DataFrame:
    """License notices of every document."""
    return licenses.find_licenses(_documents(spark, tables))


def mix_sources(spark: SparkSession, tables: str) -> DataFrame:
    """How many words a mix of all sources takes from every document."""
    return mixing.mixed_shares(_documents(spark, tables))


def compress_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """Four bytes for every vector, with codebooks learned from all of them."""
    return vector_codes.vector_codes(spark.read.parquet(f"{tables}/embeddings.parquet"))
