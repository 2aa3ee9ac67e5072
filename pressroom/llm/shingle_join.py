"""Exact join of near-equal documents on the Jaccard similarity of their word n-grams.

Two sets that are similar enough must share a token among the first few under
any order of all tokens. The join uses many orders:

1. Random orders, in groups of four. Sets that have the same first token
   under all four orders of a group meet; the number of groups makes it
   certain, up to ``MISS``, that a similar pair does.
2. All those orders together. Sets that meet are candidates if their first
   tokens agree under so many orders as a similar pair reaches, again up to
   ``MISS``. Sets that share no more than a common passage fail here.
   Candidates are chained into blocks instead of being listed as pairs.
3. Inside a block, orders that put rare tokens first. A pair is verified only
   if it shares prefix tokens under every one of them.

Verified links are reported as a spanning forest, so a family of thousands of
near copies costs thousands of rows, not millions, and no link between
different texts is lost for the components.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pressroom.llm import batches
from pressroom.llm.components import components
from pressroom.sources.store import materialize, ship_package

# Chance that two sets just at the threshold never meet, and that they meet but are no candidates.
MISS = 1e-10

# Orders that must agree on the first token.
ORDERS_TOGETHER = 4

# Orders whose first tokens are kept, one byte each, to tell candidates from sets that merely meet.
SKETCH_ORDERS = 96

# Sets that one tile of a large group holds, and about how many sets one call compares.
TILE_SETS, SETS_TOGETHER = 2_000, 5_000

# Rare-first orders that filter the pairs of a block.
PREFIX_ORDERS = 3

# Tokens of the sets that one task compares. A larger block is split into tiles, and tasks take pairs of tiles.
TILE_TOKENS = 500_000

_ODD = np.random.default_rng(20).integers(0, 2**63, 4096, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(29))


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of each text as 64-bit hashes in rising order, and where each set starts.

    Words are runs of anything but ASCII white space, with A-Z in lower case.
    A text with fewer than ``width`` words is one shingle; without words it
    has none.
    """
    data, starts = batches.text_bytes(texts)
    words, first = batches.words(batches.lowered(data), starts)
    coded = words.dictionary_encode()
    hashes = pd.util.hash_array(coded.dictionary.to_numpy(zero_copy_only=False).astype(object), categorize=False)
    of_word = hashes[coded.indices.to_numpy(zero_copy_only=False)] if len(words) else hashes.astype(np.uint64)
    # a run of w words is the sum of w products; shorter texts leave the rest out
    runs = np.zeros(len(of_word), np.uint64)
    for j in range(width):
        runs[: max(0, len(runs) - j)] += of_word[j:] * _ODD[-1 - j]
    runs = _mixed(runs)
    sets = []
    for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
        if b - a >= width:
            sets.append(np.unique(runs[a : b - width + 1]))
        elif b > a:
            sets.append(_mixed((of_word[a:b] * _ODD[-1 - np.arange(b - a)]).sum(dtype=np.uint64, keepdims=True)))
        else:
            sets.append(runs[:0])
    return np.concatenate([runs[:0], *sets]), np.concatenate([[0], np.cumsum([len(s) for s in sets])]).astype(np.int64)


def _first_tokens(tokens: np.ndarray, starts: np.ndarray, groups: int) -> tuple[np.ndarray, np.ndarray]:
    """For each set, one key for each group of orders, and a sketch of one byte for each order.

    Both are made of the first token under each order.
    """
    keys = np.zeros((len(starts) - 1, groups), np.uint64)
    sketch = np.zeros((len(starts) - 1, groups * ORDERS_TOGETHER), np.uint8)
    filled = np.flatnonzero(np.diff(starts))
    if len(filled):
        for g in range(groups):
            key = np.full(len(filled), g, np.uint64)
            for o in range(g * ORDERS_TOGETHER, (g + 1) * ORDERS_TOGETHER):
                first = np.minimum.reduceat(tokens * _ODD[o], starts[filled])
                sketch[filled, o] = first.astype(np.uint8)
                key = _mixed(key + first)
            keys[filled, g] = key
    return keys, np.ascontiguousarray(sketch[:, :SKETCH_ORDERS])


def _groups(percent: int) -> int:
    """Groups of orders until a similar pair has met, up to ``MISS``."""
    together = (percent / 100) ** ORDERS_TOGETHER
    return math.ceil(math.log(MISS) / math.log(1 - together)) if percent < 100 else 1


def least_agreement(orders: int, percent: int) -> int:
    """Orders under which the first tokens of similar sets agree at least, up to ``MISS``."""
    share, below, least = percent / 100, 0.0, 0
    while least < orders:
        below += math.comb(orders, least) * share**least * (1 - share) ** (orders - least)
        if below > MISS:
            break
        least += 1
    return least


def _digests(tokens: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Two independent 64-bit sums that tell sets apart."""
    out = []
    for odd in _ODD[-20:-18]:
        total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_mixed(tokens * odd), dtype=np.uint64)])
        out.append((total[starts[1:]] - total[starts[:-1]]).view(np.int64))
    return out[0], out[1]


def link_sets(tokens: np.ndarray, starts: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """A spanning forest of the links among sets, as pairs of their positions.

    Sets link when 100 * intersection >= ``percent`` * union.
    """
    size = np.diff(starts)
    _, code, count = np.unique(tokens, return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(size)), size)
    prefix = size - -(-size * percent // 100) + 1
    # under each order: the prefix tokens of each set, and the sets by prefix token
    orders = []
    for o in range(PREFIX_ORDERS):
        order = np.lexsort((tokens * _ODD[o], count[code], row))
        kept = order[np.arange(len(order)) - np.repeat(starts[:-1], size) < prefix[row]]
        by_token = kept[np.argsort(code[kept], kind="stable")]
        bounds = np.searchsorted(code[by_token], np.arange(len(count) + 1))
        orders.append((code[kept], np.concatenate([[0], np.cumsum(np.minimum(prefix, size))]), row[by_token], bounds))
    group = np.arange(len(size))
    forest = []
    held = np.zeros(len(count), bool)
    for i in range(len(size)):
        shared = None
        for prefix_codes, at, rows, bounds in orders:
            mine = prefix_codes[at[i] : at[i + 1]]
            found = np.unique(rows[batches.ranges(bounds[mine], bounds[mine + 1] - bounds[mine])])
            found = found[found < i] if shared is None else np.intersect1d(found, shared, assume_unique=True)
            shared = found[group[found] != group[i]]
            if not len(shared):
                break
        if not len(shared):
            continue
        mine = code[starts[i] : starts[i + 1]]
        held[mine] = True
        lengths = size[shared]
        common = np.add.reduceat(held[code[batches.ranges(starts[shared], lengths)]].astype(np.int64), np.cumsum(lengths) - lengths)
        held[mine] = False
        for j in shared[100 * common >= percent * (size[i] + lengths - common)].tolist():
            if group[j] != group[i]:
                forest.append((i, j))
                group[group == group[j]] = group[i]
    return forest


def _describe(docs: DataFrame, width: int, groups: int) -> DataFrame:
    """doc_id, text_key, n_shingles, the digests of the set and its candidate keys, for every row."""

    def describe(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            for a, b in batches.slices(part.column(2)):
                tokens, starts = shingle_sets(part.column(2).slice(a, b - a), width)
                keys, sketch = _first_tokens(tokens, starts, groups)
                offsets = pa.array(np.arange(b - a + 1, dtype=np.int32) * groups)
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column(0).slice(a, b - a),
                        part.column(1).slice(a, b - a),
                        pa.array(np.diff(starts)),
                        *map(pa.array, _digests(tokens, starts)),
                        pa.ListArray.from_arrays(offsets, pa.array(keys.view(np.int64).ravel())),
                        pa.array(map(bytes, sketch), pa.binary()),
                    ],
                    names=["doc_id", "text_key", "n_shingles", "digest", "digest2", "keys", "sketch"],
                )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.xxhash64("text").alias("text_key"), "text").mapInArrow(
        describe, f"doc_id {kind}, text_key long, n_shingles long, digest long, digest2 long, keys array<long>, sketch binary"
    )


def _distinct_sets(rows: DataFrame) -> DataFrame:
    """Each different set once, numbered by ``node``, with its smallest doc_id and one document that has it."""
    return (
        rows.where("n_shingles > 0")
        .groupBy("digest", "digest2")
        .agg(
            F.min("doc_id").alias("smallest"),
            F.min(F.struct("text_key", "doc_id")).alias("sample"),
            *(F.first(c).alias(c) for c in ("n_shingles", "keys", "sketch")),
        )
        .withColumn("node", F.monotonically_increasing_id())
    )


def _in_tile_pairs(rows: DataFrame) -> DataFrame:
    """Each row once for every pair of tiles, ``one`` and ``two``, that it takes part in.

    ``tiles`` says into how many tiles the group of a row is split. A tile
    meets every other tile of its group; a single tile meets itself.
    """
    return (
        rows.withColumn("tile", F.pmod(F.xxhash64("node"), F.col("tiles")))
        .withColumn("with", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
        .where("tiles = 1 OR tile <> with")
        .withColumns({"one": F.least("tile", "with"), "two": F.greatest("tile", "with")})
        .drop("tile", "with", "tiles")
    )


def _agreeing(keys: np.ndarray, sketches: np.ndarray, least: int) -> np.ndarray:
    """Pairs of positions that connect all sets of one key whose sketches agree in ``least`` places.

    Equal keys stand together. Most sets agree with the first of their key;
    only the others are compared with every set of the key.
    """
    starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    first = np.repeat(starts, np.diff(np.append(starts, len(keys))))
    near = (sketches == sketches[first]).sum(axis=1) >= least
    row = np.arange(len(keys))
    pairs = [np.stack([first, row], axis=1)[near & (row > first)]]
    label = np.where(near, first, row)
    for i in np.flatnonzero(~near).tolist():
        a = first[i]
        b = np.searchsorted(starts, a, side="right")
        b = starts[b] if b < len(starts) else len(keys)
        met = a + np.flatnonzero((sketches[a:b] == sketches[i]).sum(axis=1) >= least)
        labels, at = np.unique(label[met], return_index=True)
        joined = met[at[labels != label[i]]]
        if len(joined):
            pairs.append(np.stack([np.full(len(joined), i), joined], axis=1))
            label[a:b][np.isin(label[a:b], labels)] = label[i]
    return np.concatenate(pairs)


def candidates(sets: DataFrame, percent: int) -> DataFrame:
    """Pairs of nodes that connect all sets which share a key and have similar sketches."""
    keyed = sets.select("node", F.explode("keys").alias("key"))
    met = materialize(keyed.groupBy("key").agg(F.count("*").alias("members")).where("members > 1"))
    calls = (met.agg(F.sum("members")).first()[0] or 0) // SETS_TOGETHER + 1
    meeting = keyed.join(met, "key").withColumn("tiles", F.floor((F.col("members") - 1) / TILE_SETS) + 1).drop("members")
    placed = _in_tile_pairs(meeting).join(sets.select("node", "sketch"), "node")
    placed = placed.select("node", "sketch", F.xxhash64("key", "one", "two").alias("place"))

    def connect(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values(["place", "node"], ignore_index=True)
        sketches = np.frombuffer(b"".join(part["sketch"]), np.uint8).reshape(len(part), -1)
        pairs = _agreeing(part["place"].to_numpy(), sketches, least_agreement(sketches.shape[1], percent))
        node = part["node"].to_numpy()
        return pd.DataFrame({"a": node[pairs[:, 0]], "b": node[pairs[:, 1]]})

    return placed.groupBy(F.pmod("place", F.lit(calls)).alias("call")).applyInPandas(connect, "a long, b long")


def _links(docs: DataFrame, sets: DataFrame, width: int, percent: int) -> DataFrame:
    """Verified links between different sets, enough to connect each component."""
    blocks = components(candidates(sets, percent))
    members = blocks.join(sets.select("node", "sample", "n_shingles", "digest", "digest2"), "node")
    tiles = members.groupBy("root").agg(F.floor(F.sum("n_shingles") / TILE_TOKENS + 1).alias("tiles"))
    members = materialize(
        members.join(tiles, "root").select(
            "root", "tiles", "node", "digest", "digest2", F.col("sample.doc_id").alias("doc_id"), "sample.text_key"
        )
    )

    def sets_again(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            for a, b in batches.slices(part.column(0)):
                tokens, starts = shingle_sets(part.column(0).slice(a, b - a), width)
                offsets, raw = pa.py_buffer((starts * 8).astype(np.int32)), pa.py_buffer(tokens)
                shingles = pa.BinaryArray.from_buffers(pa.binary(), b - a, [None, offsets, raw])
                yield pa.RecordBatch.from_arrays(
                    [*map(pa.array, _digests(tokens, starts)), shingles], names=["digest", "digest2", "shingles"]
                )

    texts = docs.select("doc_id", "text", F.xxhash64("text").alias("text_key")).alias("d")
    wanted = members.select("doc_id", "text_key").distinct().alias("m")
    same = F.col("d.doc_id").eqNullSafe(F.col("m.doc_id")) & (F.col("d.text_key") == F.col("m.text_key"))
    shingles = (
        texts.join(wanted, same, "left_semi")
        .select("text")
        .mapInArrow(sets_again, "digest long, digest2 long, shingles binary")
        .dropDuplicates(["digest", "digest2"])
    )
    placed = _in_tile_pairs(members.join(shingles, ["digest", "digest2"]).select("root", "node", "shingles", "tiles"))

    def link(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values("node", ignore_index=True)
        tokens = np.frombuffer(b"".join(part["shingles"]), np.uint64)
        starts = np.concatenate([[0], np.cumsum(part["shingles"].map(len))]).astype(np.int64) // 8
        pairs = np.array(link_sets(tokens, starts, percent), np.int64).reshape(-1, 2)
        node = part["node"].to_numpy()
        return pd.DataFrame({"a": node[pairs[:, 0]], "b": node[pairs[:, 1]]})

    return placed.groupBy("root", "one", "two").applyInPandas(link, "a long, b long")


def _classified(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """doc_id, text_key, n_shingles, root and component_id of every row; the root numbers the component."""
    ship_package(docs.sparkSession)
    rows = materialize(_describe(docs, width, _groups(percent)))
    sets = materialize(_distinct_sets(rows))
    roots = materialize(components(_links(docs, sets, width, percent)))
    joined = sets.select("digest", "digest2", "node", "smallest").join(roots, "node", "left")
    joined = joined.withColumn("root", F.coalesce("root", "node"))
    least = joined.groupBy("root").agg(F.min("smallest").alias("component_id"))
    of_set = joined.join(least, "root").select("digest", "digest2", "root", "component_id")
    return (
        rows.drop("keys", "sketch")
        .join(of_set, ["digest", "digest2"], "left")
        .withColumn("component_id", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")))
        .select("doc_id", "text_key", "n_shingles", "root", "component_id")
    )


def near_copies(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """doc_id, n_shingles and component_id of every document.

    Documents link when their sets of ``width``-word shingles have a Jaccard
    similarity of at least ``percent`` / 100; ``component_id`` is the smallest
    ``doc_id`` that links reach, the document's own included. Documents
    without words link with nothing. Repeated rows are documents of their own;
    a component in which every ``doc_id`` is null has a null id.
    """
    return _classified(docs, width, percent).drop("text_key", "root")


def without_near_copies(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """One document of each component, with all its columns: the one with the smallest ``doc_id``.

    A null ``doc_id`` counts as larger than any other. Documents without words
    stay, all of them.
    """
    key = F.struct(F.col("doc_id").isNull(), "doc_id", "text_key", "copies")
    kept = (
        _classified(docs, width, percent)
        .where("n_shingles > 0")
        .groupBy("root", "doc_id", "text_key")
        .agg(F.count("*").alias("copies"))
        .groupBy("root")
        .agg(F.min(key).alias("kept"))
        .select("kept.doc_id", "kept.text_key", "kept.copies")
        .alias("k")
    )
    # the document travels as one value, so its columns may have any name
    whole = docs.select(F.struct("*").alias("document"), F.col("doc_id").alias("id"), F.xxhash64("text").alias("key")).alias("d")
    same = F.col("d.id").eqNullSafe(F.col("k.doc_id")) & (F.col("d.key") == F.col("k.text_key"))
    found = whole.join(kept, same).select("document", "id", "key", "copies")
    once = found.where("copies = 1").select("document.*")
    repeated = found.where("copies > 1").dropDuplicates(["id", "key"]).select("document.*")
    wordless = docs.where(~F.coalesce("text", F.lit("")).rlike(r"[^\x20\x09-\x0D]"))
    return once.unionByName(repeated).unionByName(wordless)
