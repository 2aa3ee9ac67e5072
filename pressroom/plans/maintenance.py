"""Compaction: fold the change sets runs wrote for a table into a new base snapshot."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pressroom.operators.changes import fold_changes
from pressroom.plans.context import JobContext
from pressroom.sources.versions import current_state

def compact(spark: SparkSession, base_dir: str, table: str, changes_path: str, key: str = "news_id") -> DataFrame:
    """Writes ``table`` of ``base_dir`` merged with the change sets under ``changes_path``
    as a new snapshot and returns it. The key of ``sitemap_log`` is ``id``."""
    ctx = JobContext(spark, base_dir)
    base = getattr(ctx.tables, table)
    changes = spark.read.parquet(changes_path).select("*", F.col("_metadata.file_path").alias("_path"))
    return ctx.commit(table, current_state(base, changes, key))


def raw_news_compaction(spark: SparkSession, base_dir: str) -> DataFrame:
    """raw_news with the logged changes of its runs folded in; written as the new base."""
    ctx = JobContext(spark, base_dir)
    return ctx.commit("raw_news", fold_changes(ctx.tables.raw_news, ctx.tables.raw_news_changes))
