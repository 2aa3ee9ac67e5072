"""Shards of near-equal size through a fixed number of virtual slots.

A document's text decides its slot, so copies stay together. A map says which
shard holds each slot. It is stored in versions: a new version starts from the
last one and moves only the slots that even out the shards again, so most data
stays where it is. Column expressions do all work on rows; the driver only
sees one line for each slot.
"""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pressroom.sources.store import materialize

SLOTS = 8192

# The texts of a slot larger than a shard's fair share are dealt to this many groups, which may lie in different
# shards. Only a text that is itself larger is split by row, into this many groups for each fair share.
HOT_GROUPS = 32

# Groups are cut into parts where a slot holds more rows than this, or than all rows divided by MOST_PARTS if that is more.
PART_ROWS = 100_000

# Parts of a group at most. They lie in one shard; group g has the parts from g * MOST_PARTS on.
MOST_PARTS = 4096

# Largest difference between two shards, as a share of their mean size, at which slots stay where they are.
TOLERANCE = 0.001

MAP_SCHEMA = "slot int, part int, shard int, rows long, bytes long"


def balance(units: list[tuple[object, int]], shards: int, placed: dict[object, int] | None = None) -> dict[object, int]:
    """The shard of each unit, given its size: new units go to the lightest shard, then single moves even them out.

    ``placed`` holds the shards of an earlier version; units in it only move
    if that brings the heaviest and the lightest shard closer together.
    """
    placed = {u: s for u, s in (placed or {}).items() if s < shards}
    size, load, held = dict(units), [0] * shards, defaultdict(set)
    for unit, n in sorted(units, key=lambda x: (-x[1], str(x[0]))):
        shard = placed.get(unit)
        if shard is None:
            shard = load.index(min(load))
        load[shard] += n
        held[shard].add(unit)
    for _ in range(4 * len(units)):
        low, high = load.index(min(load)), load.index(max(load))
        gap = load[high] - load[low]
        movable = [u for u in held[high] if 0 < size[u] < gap]
        if gap * shards <= TOLERANCE * sum(load) or not movable:
            break
        unit = min(movable, key=lambda u: (abs(gap - 2 * size[u]), str(u)))
        held[high].remove(unit)
        held[low].add(unit)
        load[high] -= size[unit]
        load[low] += size[unit]
    return {u: s for s, units_of in held.items() for u in units_of}


def slot_map(rows: DataFrame, shards: int, earlier: DataFrame | None = None) -> DataFrame:
    """The shard of every slot part, for rows with ``slot``, ``part`` and ``size``."""
    found = rows.groupBy("slot", "part").agg(F.count("*").alias("rows"), F.sum("size").alias("bytes")).collect()
    total: dict[object, int] = defaultdict(int)
    for r in found:
        total[r.slot, r.part // MOST_PARTS] += r.bytes
    placed = {(r.slot, r.part // MOST_PARTS): r.shard for r in earlier.collect()} if earlier else None
    shard = balance(list(total.items()), shards, placed)
    lines = [(r.slot, r.part, shard[r.slot, r.part // MOST_PARTS], r.rows, r.bytes) for r in found]
    return rows.sparkSession.createDataFrame(sorted(lines), MAP_SCHEMA)


def assign(docs: DataFrame, shards: int, map_folder: str, version: int = 0) -> DataFrame:
    """Shard and place of every document; the map is written to ``map_folder/version=<version>``.

    From version 1 on, the map of the version before is the starting point.
    Sizes are the UTF-8 bytes of the text plus 8; a null text has none.
    ``slot`` numbers the documents of a shard from 0 without gaps. Copies of a
    text share a shard unless they are more than one shard should hold.
    Repeated rows are documents of their own.
    """
    spark = docs.sparkSession
    text = F.coalesce("text", F.lit(""))
    rows = materialize(
        docs.select(
            "doc_id",
            (F.octet_length(text) + 8).cast("long").alias("size"),
            F.crc32(text.cast("binary")).alias("text_crc32"),
            F.xxhash64(text).alias("text_key"),
            F.pmod(F.xxhash64(text), F.lit(SLOTS)).cast("int").alias("slot"),
            F.monotonically_increasing_id().alias("row"),
        )
    )
    slots = rows.groupBy("slot").agg(F.sum("size").alias("bytes"), F.count("*").alias("n"))
    fair = slots.agg(
        (F.sum("bytes") / shards).alias("fair"), F.greatest(F.sum("n") / MOST_PARTS, F.lit(PART_ROWS)).alias("most")
    )
    # one line for each slot, so its size is bounded
    slots = slots.join(F.broadcast(fair)).select(
        "slot", "fair", "most", (F.col("bytes") > F.col("fair")).alias("hot"), F.ceil(F.col("n") / F.col("most")).alias("parts")
    )
    rows = rows.join(F.broadcast(slots), "slot")
    # fewer texts than shards are larger than a fair share
    large = rows.where("hot").groupBy("text_key", "fair", "most").agg(F.sum("size").alias("bytes"), F.count("*").alias("n"))
    pieces = F.greatest(F.ceil(F.col("n") / F.col("most")), F.ceil(HOT_GROUPS * F.col("bytes") / F.col("fair")))
    large = large.where(F.col("bytes") > F.col("fair")).select("text_key", pieces.alias("pieces"))
    by_row = F.xxhash64("row")
    part = (
        F.when(F.col("pieces").isNotNull(), (1 + HOT_GROUPS + F.pmod(by_row, F.col("pieces"))) * MOST_PARTS)
        .when(F.col("hot"), (1 + F.pmod(F.xxhash64("text_key"), F.lit(HOT_GROUPS))) * MOST_PARTS + F.pmod(by_row, F.col("parts")))
        .otherwise(F.pmod(by_row, F.col("parts")))
    )
    rows = rows.join(F.broadcast(large), "text_key", "left").withColumn("part", part.cast("int"))
    earlier = spark.read.parquet(f"{map_folder}/version={version - 1}") if version else None
    slot_map(rows, shards, earlier).write.parquet(f"{map_folder}/version={version}")
    stored = spark.read.parquet(f"{map_folder}/version={version}")
    # both windows run over the map, or over one part of a slot
    before = "coalesce(sum(rows) over (partition by shard order by slot, part rows between unbounded preceding and 1 preceding), 0)"
    places = F.broadcast(stored.select("slot", "part", "shard", F.expr(before).alias("first")))
    number = F.expr("row_number() over (partition by slot, part order by row)")
    return (
        rows.withColumn("number", number)
        .join(places, ["slot", "part"])
        .select(
            "doc_id",
            "size",
            "text_crc32",
            F.lit("bytes").alias("law"),
            "shard",
            (F.col("first") + F.col("number") - 1).alias("slot"),
            F.lit(None).cast("int").alias("grown_shard"),
        )
    )
