"""Folds a log of inserts and column patches into a table.

A patch names the columns it sets, so the state of a row is not its latest
change: every column has a latest change of its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fold_changes(base: DataFrame, changes: DataFrame) -> DataFrame:
    """``base`` after all ``changes``, which may come in any stored order.

    Changes apply by run_at, step and change_id. An 'insert' adds a row unless
    its news_id is there already. A 'patch' sets the columns in ``set_columns``
    of a row that is there, nulls included, and stamps updated_at with run_at.
    Other operations and unknown columns are ignored. Folding a first part of
    the runs and then the rest gives the same rows.

    Every choice is a grouped minimum or maximum, combined before its shuffle,
    and rows without changes are only filtered.
    """
    columns = [c for c in base.columns if c != "news_id"]
    at = F.struct("run_at", "step", "change_id").alias("at")
    touched = changes.where(F.col("op").isin("insert", "patch")).select("news_id").distinct()

    # a row starts from its stored state, else from its first insert; nulls are the smallest
    before_all = F.lit(None).cast(changes.select(at).schema["at"].dataType).alias("at")
    stored = base.join(touched, "news_id", "left_semi").select("news_id", before_all, *columns)
    inserted = changes.where("op = 'insert'").select("news_id", at, *columns)
    start = stored.unionByName(inserted).groupBy("news_id").agg(F.min(F.struct("at", *columns)).alias("start"))

    patches = changes.where("op = 'patch'").select("news_id", at, "run_at", "set_columns", F.struct(*columns).alias("new"))
    later = patches.join(start.select("news_id", F.col("start.at").alias("since")), "news_id").where(
        F.col("since").isNull() | (F.col("at") > F.col("since"))
    )
    set_last = [
        F.max(F.when(F.array_contains("set_columns", c), F.struct("at", F.col(f"new.{c}").alias("value")))).alias(f"_{c}")
        for c in columns
        if c != "updated_at"
    ]
    patched = later.groupBy("news_id").agg(*set_last, F.max("run_at").alias("patched_at"))

    def column(name: str):
        if name == "updated_at":
            return F.coalesce("patched_at", "start.updated_at").alias(name)
        return F.when(F.col(f"_{name}").isNotNull(), F.col(f"_{name}.value")).otherwise(F.col(f"start.{name}")).alias(name)

    folded = start.join(patched, "news_id", "left").select("news_id", *map(column, columns))
    return base.join(touched, "news_id", "left_anti").unionByName(folded.select(*base.columns))
