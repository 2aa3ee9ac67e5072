"""Exact search for the vectors with the highest inner product, by MaxScore.

A query is a list of terms: a dimension and the sign of the query's component.
The posting list of a term names the vectors whose component has that sign, so
terms add to a score, and opposite signs only lower it. Terms whose largest
possible contributions together stay below the current k-th score are not
essential: a vector found in no other list cannot enter the result. The
essential lists are traversed; what can still compete is scored in full.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pressroom.sources.store import materialize, ship_package

# Vectors of one shard, and queries that one task answers over it.
SHARD_VECTORS = 8_192
QUERY_BLOCK = 8_192

# Vectors with the largest components of each strong term that are scored first, to start with a good bound.
SEEDS = 16
SEED_TERMS = 8


class Postings:
    """Posting lists of a shard: for each dimension and sign, the vectors and the size of their components."""

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors
        self.lists = {}
        self.bounds = np.zeros((2, vectors.shape[1]), vectors.dtype)
        for positive in (0, 1):
            for d in range(vectors.shape[1]):
                column = vectors[:, d] if positive else -vectors[:, d]
                rows = np.flatnonzero(column > 0)
                impact = column[rows]
                order = np.argsort(-impact, kind="stable")
                self.lists[positive, d] = rows[order], impact[order]
                self.bounds[positive, d] = impact.max(initial=0)

    def search(self, query: np.ndarray, own: int, k: int, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rows of the ``k`` best vectors other than row ``own``, and their scores."""
        sign, weight = (query > 0).astype(int), np.abs(query)
        bound = weight * self.bounds[sign, np.arange(len(query))]
        terms = np.argsort(bound, kind="stable")
        seeds = np.unique(np.concatenate([self.lists[sign[d], d][0][:SEEDS] for d in terms[-SEED_TERMS:]]))
        seeds = seeds[seeds != own]
        first = np.sort(self.vectors[seeds] @ query)
        least = first[-k] if len(first) >= k else None
        below = np.cumsum(bound[terms])  # what the weakest terms can add together
        essential = 0 if least is None else int(np.searchsorted(below, least, side="left"))
        if least is None or least <= 0:  # a vector in no list at all may still be among the best
            rows = np.arange(len(self.vectors))
        else:
            partial = np.zeros(len(self.vectors), self.vectors.dtype)
            for d in terms[essential:]:
                at, impact = self.lists[sign[d], d]
                partial[at] += weight[d] * impact
            rest = below[essential - 1] if essential else 0
            rows = np.flatnonzero(partial + rest >= least)
            for d in terms[:essential][::-1]:  # probe the other lists while a vector can compete
                rest -= bound[d]
                partial[rows] += np.maximum(self.vectors[rows, d] * query[d], 0)
                rows = rows[partial[rows] + rest >= least]
        rows = rows[rows != own]
        scores = self.vectors[rows] @ query
        best = np.lexsort((ids[rows], -scores))[:k]
        return rows[best], scores[best]


def _matrix(column: pd.Series, width: int) -> np.ndarray:
    """Vectors as rows; a shorter one counts as ending in zeros."""
    out = np.zeros((len(column), width), np.int64)
    for i, v in enumerate(column):
        out[i, : len(v)] = v
    return out


def _one_of(count: int) -> Column:
    return F.pmod(F.xxhash64("row"), F.lit(count)).cast("int")


def _each_of(count: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))


def nearest(embeddings: DataFrame, queries: Column, k: int = 5, scale: int = 256) -> DataFrame:
    """The ``k`` vectors with the highest integer inner product for each row where ``queries`` holds.

    Components x count as floor(scale * x). Ties go to the smaller ``vec_id``.
    Every row but the query's own is a candidate, also one that repeats it.
    Rows without a ``vec_id`` or a vector, and vectors with a component that
    is null or not finite, take no part. A shorter vector counts as ending in
    zeros, so an empty one has a product of 0 with every other.
    """
    ship_package(embeddings.sparkSession)
    bad = F.exists("embedding", lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf")))
    ready = materialize(
        embeddings.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull())
        .where(~bad)
        .select(
            F.col("vec_id").cast("long").alias("vec_id"),
            F.transform("embedding", lambda c: F.floor(F.lit(float(scale)) * c.cast("double"))).alias("vector"),
            F.coalesce(queries, F.lit(False)).alias("asks"),
        )
        .withColumn("row", F.monotonically_increasing_id())
    )
    n, asked = ready.agg(F.count("*"), F.count_if("asks")).first()
    shards, blocks = n // SHARD_VECTORS + 1, asked // QUERY_BLOCK + 1
    columns = ["vec_id", "vector", "row"]
    vectors = ready.select(*columns, _one_of(shards).alias("shard"), _each_of(blocks).alias("block"))
    asking = ready.where("asks").select(*columns, _each_of(shards).alias("shard"), _one_of(blocks).alias("block"))

    def search(vectors: pd.DataFrame, asking: pd.DataFrame) -> pd.DataFrame:
        names = ["query_row", "query_id", "vec_id", "score"]
        if not len(vectors) or not len(asking):
            return pd.DataFrame(np.zeros((0, 4), np.int64), columns=names)
        width = max(vectors["vector"].map(len).max(), asking["vector"].map(len).max(), 1)
        postings, ids = Postings(_matrix(vectors["vector"], width)), vectors["vec_id"].to_numpy()
        at = {row: i for i, row in enumerate(vectors["row"].tolist())}
        out = []
        for row, key, query in zip(asking["row"], asking["vec_id"], _matrix(asking["vector"], width)):
            rows, scores = postings.search(query, at.get(row, -1), k, ids)
            out.append(np.column_stack([np.full(len(rows), row), np.full(len(rows), key), ids[rows], scores]))
        return pd.DataFrame(np.concatenate(out), columns=names)

    found = (
        vectors.groupBy("shard", "block")
        .cogroup(asking.groupBy("shard", "block"))
        .applyInPandas(search, "query_row long, query_id long, vec_id long, score long")
    )
    order = Window.partitionBy("query_row").orderBy(F.desc("score"), "vec_id")
    return (
        found.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )
