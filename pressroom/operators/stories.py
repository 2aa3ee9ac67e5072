"""Which items tell the same story, found without listing the pairs of items.

Two items match when their headlines or their vectors are alike. Many items
carry the same headline or vector, so the pairs of items grow with the square
of the table while the different texts do not. An item therefore stands under
two keys, its headline and its vector, and similarity is computed once between
keys (:func:`alike_keys`). What an item needs to know about the others, such as
the first one that it matches, is gathered per key.

Where only items at most ``span`` microseconds apart may match, time is cut into
slots of that length: all items of one slot are near each other, and from the
slot before only the later ones are.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pressroom.config import Settings
from pressroom.functions.similarity import as_double_vector, trigram_set, vector_norm
from pressroom.operators.pairs import block_scores, pair_sim, pair_trg, prefix_tokens
from pressroom.sources.store import materialize


def title_key(title: Column) -> Column:
    return F.md5(title)


def vector_key(vector: Column) -> Column:
    return F.md5(vector.cast("string"))


def window_span(settings: Settings) -> int:
    """The dedup window in microseconds."""
    return settings.dedup_window_days * 86_400_000_000


def places(items: DataFrame, title_col: str, order: Column, at: Column | None = None, slot: Column | None = None,
           vectors: bool = True) -> DataFrame:
    """Where each item stands: ``key`` and ``slot``, with its order ``ord`` and its time ``at`` in microseconds.

    ``order`` is a struct that ends with the item's news_id.
    """
    keys = [title_key(F.col(title_col)), *([vector_key(F.col("embedding"))] if vectors else [])]
    return items.select(
        order.alias("ord"),
        (F.lit(None).cast("long") if at is None else F.unix_micros(at)).alias("at"),
        (F.lit(0) if slot is None else slot).cast("long").alias("slot"),
        F.explode(F.array_compact(F.array(*keys))).alias("key"),
    )


# ------------------------------------------------------------------ keys that are alike


def _nearby(slots: DataFrame) -> DataFrame:
    """The same rows in their slot and both neighbours."""
    return slots.withColumn("slot", F.explode(F.array(F.col("slot") - 1, F.col("slot"), F.col("slot") + 1)))


def alike_titles(left: DataFrame, right: DataFrame, trg_min: float) -> DataFrame:
    """Pairs (key, other) of headlines with similar trigrams in the same or neighbouring slots, exactly.

    Both sides have ``title`` and ``slot``. A headline is alike to itself.
    """
    left, right = (s.where("title <> ''").select(title_key(F.col("title")).alias("key"), "title", "slot").distinct()
                   for s in (left, right))
    left, right = materialize(left), materialize(right)
    texts = left.select("key", "title").union(right.select("key", "title")).distinct()
    texts = materialize(texts.select(F.col("key").alias("l_id"), trigram_set(F.col("title")).alias("l_tri")).where("size(l_tri) > 0"))
    freq = texts.select(F.explode("l_tri").alias("tok")).groupBy("tok").agg(F.count("*").alias("df"))
    tokens = materialize(prefix_tokens(texts, "l", freq, trg_min).withColumnRenamed("id", "key"))
    lp = tokens.join(left.select("key", "slot"), "key")
    rp = tokens.join(_nearby(right.select("key", "slot")), "key").select(F.col("key").alias("other"), F.col("n").alias("m"), "tok", "slot")
    fits = (F.col("n") >= F.lit(trg_min) * F.col("m") - 1e-9) & (F.col("m") >= F.lit(trg_min) * F.col("n") - 1e-9)
    found = lp.join(rp, ["tok", "slot"]).where(fits).select(F.col("key").alias("l_id"), F.col("other").alias("r_id")).distinct()
    scored = found.join(texts, "l_id").join(texts.withColumnsRenamed({"l_id": "r_id", "l_tri": "r_tri"}), "r_id")
    return scored.where(pair_trg() >= trg_min).select(F.col("l_id").alias("key"), F.col("r_id").alias("other"))


def alike_vectors(side: DataFrame, settings: Settings, sim_min: float) -> DataFrame:
    """Pairs (key, other) of close vectors in the same or neighbouring slots, exactly.

    ``side`` has ``embedding`` and ``slot``. Tiles of vectors are compared as
    matrix products; only tiles of neighbouring slots meet.
    """
    vec = F.col("embedding")
    side = materialize(
        side.where(vector_norm(vec) > 0).select("embedding", "slot").distinct().select(vector_key(vec).alias("id"), "embedding", "slot")
    )
    fullest = side.groupBy("slot").count().agg(F.max("count")).first()[0] or 0
    cores = side.sparkSession.sparkContext.defaultParallelism
    tiles = max(1, math.ceil(fullest / settings.tile_rows), min(fullest // 256, math.isqrt(cores) + 1))
    tile = F.pmod(F.xxhash64("id"), F.lit(tiles).cast("long"))
    every = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(tiles - 1).cast("long")))
    rows = side.select("id", F.col("embedding").alias("v"), F.size("embedding").alias("dim"), "slot")
    lx = rows.select("*", tile.alias("lt")).select("*", every.alias("rt"))
    rx = _nearby(rows).select("*", tile.alias("rt")).select("*", every.alias("lt"))
    by = ("dim", "slot", "lt", "rt")
    found = lx.groupBy(*by).cogroup(rx.groupBy(*by)).applyInPandas(block_scores(sim_min), "l_id string, r_id string").distinct()
    vectors = side.select("id", "embedding").dropDuplicates(["id"])

    def named(prefix: str) -> DataFrame:
        return vectors.select(F.col("id").alias(f"{prefix}_id"), as_double_vector(vec).alias(f"{prefix}_vec"), vector_norm(vec).alias(f"{prefix}_norm"))

    scored = found.join(named("l"), "l_id").join(named("r"), "r_id")
    return scored.where(pair_sim() >= sim_min).select(F.col("l_id").alias("key"), F.col("r_id").alias("other"))


def alike_keys(items: DataFrame, title_col: str, settings: Settings, slot: Column | None = None) -> DataFrame:
    """Pairs (key, other) of headlines and of vectors that make two items match, both ways round and with themselves."""
    side = items.select(F.col(title_col).alias("title"), "embedding", (F.lit(0) if slot is None else slot).cast("long").alias("slot"))
    titles = side.select("title", "slot")
    return materialize(alike_titles(titles, titles, settings.trgm_high).union(alike_vectors(side, settings, settings.sim_high)))


# ------------------------------------------------------------------ what an item matches


def around(seen: DataFrame, alike: DataFrame, span: int | None) -> DataFrame:
    """Rows of ``seen`` under every key that is alike to theirs; with a ``span`` also in the slot after their own."""
    near = alike.join(seen.withColumnRenamed("key", "other"), "other").drop("other")
    return near.withColumn("slot", F.explode(F.array("slot", F.col("slot") + 1))) if span else near


def first_match(items: DataFrame, alike: DataFrame, span: int | None = None) -> DataFrame:
    """The first earlier item that each item matches (news_id, joined); items without one are left out.

    With a ``span``, the order of the items must be that of their times.
    """
    seen = items.groupBy("key", "slot", "at").agg(F.min("ord").alias("first"))
    if span:
        # going back in time, the earliest item so far is the first one inside the window
        near = around(seen, alike, span).select("key", "slot", "at", "first", F.lit(None).cast(items.schema["ord"].dataType).alias("ord"))
        ends = items.select("key", "slot", (F.col("at") - span).alias("at"), F.lit(None).cast(items.schema["ord"].dataType).alias("first"), "ord")
        back = Window.partitionBy("key", "slot").orderBy(F.desc("at")).rangeBetween(Window.unboundedPreceding, Window.currentRow)
        found = near.union(ends).withColumn("first", F.min("first").over(back)).where("ord IS NOT NULL")
    else:
        found = items.join(around(seen, alike, None).groupBy("key", "slot").agg(F.min("first").alias("first")), ["key", "slot"])
    return _joined(found)


def _joined(found: DataFrame) -> DataFrame:
    best = found.where("first < ord").groupBy("ord.news_id").agg(F.min("first").alias("first"))
    return best.select("news_id", F.col("first.news_id").alias("joined"))
