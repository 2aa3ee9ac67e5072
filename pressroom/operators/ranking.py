"""Ordering helpers that never funnel a whole table through one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_LOW_BITS = (1 << 33) - 1


def global_position(df: DataFrame, order: list[Column], name: str, checkpoint=None) -> DataFrame:
    """Adds ``name``: the 1-based position of each row in a total order.

    The rows are range-partitioned and sorted by ``order``; within a sorted
    partition ``monotonically_increasing_id`` numbers rows consecutively, and
    the offset of each partition comes from a per-partition count (one row
    per partition, broadcast). No step gathers the rows in one task.
    ``order`` must be total (end with a unique key) for the result to be
    deterministic.
    """
    checkpoint = checkpoint or (lambda d: d.checkpoint())
    tagged = checkpoint(df.orderBy(*order).withColumn("_mid", F.monotonically_increasing_id()))
    tagged = tagged.withColumn("_part", F.shiftright("_mid", 33)).withColumn(
        "_local", F.col("_mid").bitwiseAND(F.lit(_LOW_BITS))
    )
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.withColumn(
        "_offset",
        F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
    ).select("_part", F.coalesce(F.col("_offset"), F.lit(0)).alias("_offset"))
    out = tagged.join(F.broadcast(offsets), "_part")
    return out.withColumn(name, F.col("_offset") + F.col("_local") + 1).drop(
        "_mid", "_part", "_local", "_offset"
    )


def top_k_per_group(df: DataFrame, group: list[str], order: list[Column], k: int,
                    name: str = "rank") -> DataFrame:
    """Ranks 1..k per group. Spark plans this as a partial window group limit
    before the shuffle, so a hot group sends only k rows per map task."""
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(name, F.row_number().over(w)).where(F.col(name) <= k)


def side_by_side(*rows: DataFrame) -> DataFrame:
    """Puts one-row frames (global aggregates) next to each other in one row."""
    out = rows[0]
    for other in rows[1:]:
        out = out.join(F.broadcast(other), how="inner")
    return out
