"""From raw documents to packed training sequences, in five stages.

Each stage is a function of ``(spark, docs, tables_folder)``. It gets all
documents that the stage before it kept, and its result is written as Parquet
and read again for the next one. All stages but the last return documents with
the columns they came with.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pressroom.llm import best_fit, decontaminate, language, personal_data, shingle_join
from pressroom.llm.jobs import tokenizer_file
from pressroom.sources.store import SnapshotWriter


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drops documents without letters and those in no language that the labels teach."""
    return language.in_known_language(docs)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keeps one document of each family that shares four fifths of its five-word shingles."""
    return shingle_join.without_near_copies(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drops documents that hold an item of the benchmark, edited or not."""
    return decontaminate.without_leaks(docs, spark.read.parquet(f"{tables}/benchmark.parquet"))


def redact_personal_data(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Replaces personal data in the texts by the names of its kinds."""
    return personal_data.redact(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Places the tokens of every document in training sequences."""
    return best_fit.pack_documents(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("language identification", keep_known_languages),
    ("n-gram Jaccard join", keep_one_of_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("personal data", redact_personal_data),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Applies all stages to the ``documents`` of a tables folder."""
    writer = SnapshotWriter(spark)
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    for _, stage in STAGES:
        docs = writer.write("corpus", stage(spark, docs, tables))
    return docs
