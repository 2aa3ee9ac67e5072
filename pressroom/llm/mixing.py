"""Mixes the words of several sources so that each source takes a wanted share of the result.

1. The documents of a source, in hashed order, form one stream of words that
   is cut into blocks of a fixed length.
2. Every output shard draws from a multinomial distribution how many of its
   places each source gets. What a source was drawn beyond its share goes to
   sources that were drawn too rarely, so the totals are exact.
3. The places of a source take its blocks in a pseudorandom order; when all
   are used, they start again in another order. The last place may take only
   the beginning of its block.
4. Places and blocks meet in a join on source and block number.

The driver and each task hold a few numbers for each source, because every
draw needs all shares. ``MOST_SOURCES`` bounds that; more sources are refused.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pressroom.sources.store import materialize, ship_package

WORD = r"[^\x20\x09-\x0D]+"

BLOCK_WORDS = 1024

# Blocks of a full output shard.
SHARD_BLOCKS = 8192

# Weights of the sources in the order of their names, repeated as often as needed.
WEIGHTS = (5.0, 2.0, 1.0)

# No word is taken more often.
MOST_REPEATS = 3

MOST_SOURCES = 1_000_000

# Documents of a source whose sizes one task adds up in order.
BUCKET_ROWS = 2_000


def _mixed(x: np.ndarray) -> np.ndarray:
    """Pseudorandom 64-bit numbers, one for each input."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def permuted(index: np.ndarray, size: np.ndarray, key: np.ndarray, back: bool = False) -> np.ndarray:
    """Where the permutation of ``0 .. size - 1`` that belongs to ``key`` puts each index; ``back`` undoes it.

    A Feistel network over the next power of four, repeated until the number
    falls into the range.
    """
    index, size, key = (np.array(x, np.uint64) for x in np.broadcast_arrays(index, size, key))
    half = np.ones(len(size), np.uint64)
    while (small := (np.uint64(1) << (half + half)) < size).any():
        half += small
    mask = (np.uint64(1) << half) - np.uint64(1)
    out, left = index.copy(), np.arange(len(index))
    while len(left):
        x, h, m, k = out[left], half[left], mask[left], key[left]
        high, low = x >> h, x & m
        for turn in range(4):
            if back:
                high, low = low ^ (_mixed(k + high * np.uint64(4) + np.uint64(3 - turn)) & m), high
            else:
                high, low = low, high ^ (_mixed(k + low * np.uint64(4) + np.uint64(turn)) & m)
        out[left] = (high << h) | low
        left = left[out[left] >= size[left]]
    return out.astype(np.int64)


def targets(words: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Words that each source should give: all words shared by weight, at most ``MOST_REPEATS`` times its own.

    What a source can't give is shared again among the others.
    """
    most, out = MOST_REPEATS * words.astype(float), np.zeros(len(words))
    free = words > 0
    while free.any():
        out[free] = (words.sum() - out[~free].sum()) * weights[free] / weights[free].sum()
        above = free & (out > most)
        if not above.any():
            break
        out[above] = most[above]
        free &= ~above
    return out


@dataclass
class Recipe:
    """What each source gives, as arrays with one entry for each source."""

    words: np.ndarray
    target: np.ndarray
    block_words: int
    shard_blocks: int
    seed: int

    def __post_init__(self):
        taken = np.minimum(np.rint(self.target).astype(np.int64), MOST_REPEATS * self.words)
        self.blocks = -(-self.words // self.block_words)
        self.last_block = self.words - (self.blocks - 1) * self.block_words
        some = np.maximum(self.words, 1)
        rounds, rest = taken // some, taken % some
        # the short last block of a source comes at this place of the round that is not finished
        short = permuted(np.maximum(self.blocks - 1, 0), np.maximum(self.blocks, 1), self.keys(np.arange(len(some)), rounds), back=True)
        missing = np.where(rest > short * self.block_words, self.block_words - self.last_block, 0)
        # beyond the short block, places hold as many words less as it lacks
        within = (missing > 0) & (rest <= short * self.block_words + self.last_block)
        places = np.where(within, short + 1, -(-(rest + missing) // self.block_words))
        self.places = rounds * self.blocks + places
        before = np.where(within, short * self.block_words, (places - 1) * self.block_words - missing)
        self.cut = np.where(rest > 0, rest - before, self.block_words)

    def keys(self, source: np.ndarray, round_: np.ndarray) -> np.ndarray:
        return _mixed(_mixed(np.uint64(self.seed) + source.astype(np.uint64)) + round_.astype(np.uint64))

    @property
    def shards(self) -> int:
        return int(-(-self.places.sum() // self.shard_blocks))

    def draw(self, shard: int) -> np.ndarray:
        """How many places of a shard each source gets."""
        size = min(self.shard_blocks, int(self.places.sum()) - shard * self.shard_blocks)
        return np.random.default_rng([self.seed, shard]).multinomial(size, self.places / self.places.sum())


def _slots(spark, recipe: Recipe) -> DataFrame:
    """shard, slot, source_no, block and words of every place in the mix."""

    def draw(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            for shard in part["id"]:
                count = recipe.draw(shard)
                drawn = np.flatnonzero(count)
                yield pd.DataFrame(
                    {"shard": shard, "source_no": drawn, "n": count[drawn], "slot": (np.cumsum(count) - count)[drawn]}
                )

    counts = materialize(
        spark.range(recipe.shards).mapInPandas(draw, "shard long, source_no long, n long, slot long")
    )
    drawn = np.zeros(len(recipe.places), np.int64)
    for row in counts.groupBy("source_no").agg(F.sum("n").alias("n")).collect():
        drawn[row.source_no] = row.n
    surplus, lacking = np.maximum(drawn - recipe.places, 0), np.maximum(recipe.places - drawn, 0)
    surplus_before, lacking_until = np.cumsum(surplus) - surplus, np.cumsum(lacking)

    def fill(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            for row in part.itertuples():
                turn = row.first + np.arange(row.n)
                source = np.full(row.n, row.source_no)
                beyond = turn >= recipe.places[row.source_no]
                spare = surplus_before[row.source_no] + turn[beyond] - recipe.places[row.source_no]
                source[beyond] = np.searchsorted(lacking_until, spare, side="right")
                to = source[beyond]
                turn[beyond] = drawn[to] + spare - (lacking_until - lacking)[to]
                blocks = recipe.blocks[source]
                block = permuted(turn % blocks, blocks, recipe.keys(source, turn // blocks))
                words = np.where(block == blocks - 1, recipe.last_block[source], recipe.block_words)
                words = np.where(turn == recipe.places[source] - 1, np.minimum(recipe.cut[source], words), words)
                size = min(recipe.shard_blocks, int(recipe.places.sum()) - row.shard * recipe.shard_blocks)
                slot = permuted(row.slot + np.arange(row.n), size, _mixed(np.array([row.shard], np.uint64)))
                yield pd.DataFrame({"shard": row.shard, "slot": slot, "source_no": source, "block": block, "words": words})

    first = "coalesce(sum(n) over (partition by source_no order by shard rows between unbounded preceding and 1 preceding), 0)"
    places = counts.withColumn("first", F.expr(first)).mapInPandas(
        fill, "shard long, slot long, source_no long, block long, words long"
    )
    # each line of counts becomes thousands of places, more than Spark expects when it picks a side to broadcast
    return places.hint("merge")


def _streams(docs: DataFrame, weights: Sequence[float], block_words: int, shard_blocks: int, seed: int):
    """Every document with its place in the stream of its source, and the recipe."""
    spark = docs.sparkSession
    ship_package(spark)
    rows = materialize(
        docs.select(
            "doc_id",
            "source",
            F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
            F.xxhash64("text").alias("text_key"),
            F.monotonically_increasing_id().alias("row"),
        )
    )
    found = rows.groupBy("source").agg(F.sum("size").alias("words"), F.count("*").alias("n")).limit(MOST_SOURCES + 1).collect()
    if len(found) > MOST_SOURCES:
        raise ValueError(f"more than {MOST_SOURCES} sources: group them before mixing")
    found.sort(key=lambda r: (r.source is None, r.source))
    words = np.array([r.words for r in found], np.int64)
    share = targets(words, np.resize(np.array(weights, float), len(found)))
    recipe = Recipe(words, share, block_words, shard_blocks, seed)
    numbered = spark.createDataFrame(
        [(r.source, i, r.words, float(share[i]), 1 + r.n // BUCKET_ROWS) for i, r in enumerate(found)],
        f"source {docs.schema['source'].dataType.simpleString()}, source_no long, source_size long, target double, buckets long",
    )
    # one line for each source
    rows = rows.alias("r").join(F.broadcast(numbered).alias("s"), F.col("r.source").eqNullSafe(F.col("s.source")))
    rows = rows.drop(F.col("s.source")).withColumn("order", F.xxhash64("doc_id", "text_key", F.lit(seed)))
    rows = rows.withColumn("bucket", F.pmod("order", "buckets"))
    buckets = rows.groupBy("source_no", "bucket").agg(F.sum("size").alias("words"))
    before = "coalesce(sum(words) over (partition by source_no order by bucket rows between unbounded preceding and 1 preceding), 0)"
    inside = "sum(size) over (partition by source_no, bucket order by order, doc_id, text_key, row rows between unbounded preceding and current row)"
    placed = rows.withColumn("until", F.expr(inside)).join(
        buckets.select("source_no", "bucket", F.expr(before).alias("before")), ["source_no", "bucket"]
    )
    return placed.withColumn("start", F.expr("before + until - size")).drop("before", "until", "order", "bucket", "buckets"), recipe


def _pieces(placed: DataFrame, block_words: int) -> DataFrame:
    """The parts of each document with words, by block: ``at`` in the block, ``begin`` in the document, ``n`` words."""
    cut = placed.where("size > 0").withColumn(
        "block", F.expr(f"explode(sequence(start div {block_words}, (start + size - 1) div {block_words}))")
    )
    first = F.greatest(F.col("start"), F.col("block") * block_words)
    last = F.least(F.col("start") + F.col("size"), (F.col("block") + 1) * block_words)
    return cut.withColumns({"at": first - F.col("block") * block_words, "begin": first - F.col("start"), "n": last - first})


def mixed_shares(
    docs: DataFrame,
    weights: Sequence[float] = WEIGHTS,
    block_words: int = BLOCK_WORDS,
    shard_blocks: int = SHARD_BLOCKS,
    seed: int = 11,
) -> DataFrame:
    """How many words the mix takes from each document.

    Returns doc_id, size (words), source_size, target (words that its source
    should give) and taken. Sources take ``weights`` in the order of their
    names, a null source last; the mix has as many words as all documents. No
    word is taken more than three times. Null texts, and texts without words,
    have size 0 and are never taken. Repeated rows are documents of their own.
    """
    placed, recipe = _streams(docs, weights, block_words, shard_blocks, seed)
    # a block that no place took has no words
    until = F.least(F.col("at") + F.col("n"), F.coalesce("words", F.lit(0)))
    taken = F.greatest(until - F.col("at"), F.lit(0))
    columns = ["doc_id", "size", "source_size", "target"]
    filled = (
        _pieces(placed, block_words)
        .join(_slots(docs.sparkSession, recipe), ["source_no", "block"], "left")
        .groupBy("row", *columns)
        .agg(F.sum(taken).alias("taken"))
        .drop("row")
    )
    return filled.unionByName(placed.where("size = 0").select(*columns, F.lit(0).cast("long").alias("taken")))


def mixed_texts(
    docs: DataFrame,
    weights: Sequence[float] = WEIGHTS,
    block_words: int = BLOCK_WORDS,
    shard_blocks: int = SHARD_BLOCKS,
    seed: int = 11,
) -> DataFrame:
    """The mix itself: shard, slot (from 0 in each shard), source, and the words of the block, joined by spaces."""
    placed, recipe = _streams(docs, weights, block_words, shard_blocks, seed)
    # repeated rows have one text
    texts = docs.select("doc_id", "text", F.xxhash64("text").alias("text_key")).dropDuplicates(["doc_id", "text_key"]).alias("t")
    same = F.col("p.doc_id").eqNullSafe(F.col("t.doc_id")) & (F.col("p.text_key") == F.col("t.text_key"))
    split = placed.alias("p").join(texts, same).select("p.*", F.regexp_extract_all("t.text", F.lit(WORD), F.lit(0)).alias("split"))
    pieces = _pieces(split, block_words).select(
        "source_no", "source", "block", "at", F.slice("split", F.col("begin").cast("int") + 1, F.col("n").cast("int")).alias("piece")
    )
    # a block has at most block_words pieces
    parts = F.flatten(F.transform(F.array_sort(F.collect_list(F.struct("at", "piece"))), lambda x: x["piece"]))
    blocks = pieces.groupBy("source_no", "source", "block").agg(parts.alias("split"))
    return blocks.join(_slots(docs.sparkSession, recipe), ["source_no", "block"]).select(
        "shard", "slot", "source", F.array_join(F.slice("split", F.lit(1), F.col("words").cast("int")), " ").alias("text")
    )
