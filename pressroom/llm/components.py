"""Connected components of a graph given as pairs of node numbers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pressroom.sources.store import materialize


def _stars(edges: DataFrame, large: bool) -> DataFrame:
    """Ties neighbours of each node to the smallest node around it.

    With ``large``, those above the node; else the node and those below it.
    The minimum is combined before the shuffle and joined back, so a node with
    very many neighbours never has them gathered in one group.
    """
    both = edges.union(edges.select(F.col("low"), F.col("high"))).toDF("node", "other") if large else edges.toDF("node", "other")
    least = both.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("least"))
    tied = both.join(least, "node")
    if large:
        tied = tied.where(F.col("other") > F.col("node")).select(F.col("other").alias("high"), F.col("least").alias("low"))
    else:
        tied = tied.select(F.col("other").alias("high"), F.col("least").alias("low")).union(
            least.select(F.col("node").alias("high"), F.col("least").alias("low"))
        )
    return tied.where(F.col("high") != F.col("low")).distinct()


def components(pairs: DataFrame) -> DataFrame:
    """``node`` and ``root`` of every node in ``pairs``; the root is the component's smallest node.

    Alternates large and small stars until every node is tied to its root
    alone, which takes a number of passes that grows with the logarithm of the
    graph. Each pass is checkpointed. Pairs of a node with itself tell nothing.
    """
    a, b = (F.col(c) for c in pairs.columns)
    edges = pairs.where(a != b).select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).distinct()
    edges, seen = materialize(edges), None
    while True:
        mark = edges.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if mark == seen or not mark[0]:
            break
        seen = mark
        edges = materialize(_stars(_stars(edges, large=True), large=False))
    roots = edges.select(F.col("high").alias("node"), F.col("low").alias("root"))
    return roots.union(edges.select("low", "low").distinct())
