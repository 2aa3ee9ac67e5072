"""The trie of all conversations: one node for each distinct beginning, with what its members share.

Conversations are sorted by their turns into range partitions. A node whose
members lie in several partitions is a beginning of some partition's first
conversation, the splitter. So the trie of the splitter paths, the skeleton,
goes to all tasks. Each task walks its sorted conversations once and finishes
every node outside the skeleton by itself; of skeleton nodes it only returns
partial counts. Those are added up and then rolled up from the deepest node to
the root.

The skeleton holds one path for each partition, whatever the number of
conversations, and is all that the driver sees.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pressroom.sources.store import materialize, ship_package

# Bytes that stand for a turn in a path.
KEY_BYTES = 16

# Conversation ids that are joined to one text before they are hashed.
CHUNK_IDS = 50_000

# Rows of a result batch.
BATCH_ROWS = 10_000

# Rows of three kinds leave the walk: finished nodes have no skeleton number, partial counts have one,
# and so have runs of ids, whose ``depth`` is null.
_WALKED = pa.schema(
    [
        ("skeleton", pa.int64()),
        ("parent", pa.int64()),
        ("conv_id", pa.int64()),
        ("depth", pa.int64()),
        ("parent_conv_id", pa.int64()),
        ("n_convs", pa.int64()),
        ("n_children", pa.int64()),
        ("n_leaves", pa.int64()),
        ("saved_tokens", pa.int64()),
        ("length", pa.int64()),
        ("ends", pa.string()),
    ]
)
_WALKED_SQL = (
    "skeleton long, parent long, conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, "
    "n_leaves long, saved_tokens long, length long, ends string"
)
COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


class Node:
    """An open node of the walk, with what is known of its members so far."""

    __slots__ = ("key", "depth", "length", "skeleton", "least", "convs", "children", "leaves", "saved", "ends", "ids", "waiting")

    def __init__(self, key: bytes, depth: int, length: int, skeleton: int | None):
        self.key, self.depth, self.length, self.skeleton = key, depth, length, skeleton
        self.least, self.convs, self.children, self.leaves, self.saved = None, 0, 0, 0, 0
        self.ends = hashlib.sha256()
        self.ids: list[int] = []
        self.waiting: list[tuple] = []

    def add(self, least: int, convs: int) -> None:
        self.convs += convs
        self.least = least if self.least is None else min(self.least, least)


class Walk:
    """Goes through sorted conversations and collects the rows of closed nodes."""

    def __init__(self, skeleton: dict[tuple[int, bytes], int]):
        self.skeleton = skeleton
        self.open = [Node(b"", 0, 0, 0)]
        self.rows: list[tuple] = []

    def visit(self, conv_id: int, path: bytes, lengths: list[int]) -> None:
        keys = [path[i : i + KEY_BYTES] for i in range(0, len(path), KEY_BYTES)]
        same = 0
        while same < min(len(keys), len(self.open) - 1) and self.open[same + 1].key == keys[same]:
            same += 1
        while len(self.open) > same + 1:
            self.close()
        for depth in range(same, len(keys)):
            above = self.open[-1].skeleton
            number = None if above is None else self.skeleton.get((above, keys[depth]))
            self.open.append(Node(keys[depth], depth + 1, lengths[depth], number))
        top = self.open[-1]
        top.ids.append(conv_id)
        if len(top.ids) == CHUNK_IDS:
            self.flush(top)

    def flush(self, node: Node) -> None:
        """Hashes the ids that wait at a node, or returns them where other tasks have more."""
        if not node.ids:
            return
        text = ",".join(map(str, node.ids))
        if node.skeleton is None:
            node.ends.update(f",{text}".encode() if node.convs > 0 else text.encode())
        else:
            self.rows.append((node.skeleton, None, node.ids[0], None, None, None, None, None, None, None, text))
        node.add(node.ids[0], len(node.ids))
        node.ids = []

    def close(self) -> None:
        """Ends the deepest open node. Its row waits until the smallest id of its parent is known."""
        node = self.open.pop()
        self.flush(node)
        for row in node.waiting:
            self.rows.append((*row[:4], node.least, *row[5:]))
        if node.skeleton is not None:
            self.rows.append(
                (node.skeleton, None, node.least, node.depth, None, node.convs, node.children, node.leaves, node.saved, node.length, None)
            )
            return
        parent = self.open[-1]
        self.flush(parent)
        leaves, saved = node.leaves or 1, node.saved + (node.convs - 1) * node.length
        row = (None, parent.skeleton, node.least, node.depth, None, node.convs, node.children, leaves, saved, None, node.ends.hexdigest())
        (parent.waiting if parent.skeleton is None else self.rows).append(row)
        parent.add(node.least, node.convs)
        parent.children += 1
        parent.leaves += leaves
        parent.saved += saved

    def batches(self, least: int) -> Iterator[pa.RecordBatch]:
        while len(self.rows) >= least and self.rows:
            now, self.rows = self.rows[:BATCH_ROWS], self.rows[BATCH_ROWS:]
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*now), _WALKED)], schema=_WALKED)


def _paths(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """conv_id, path (the keys of its turns in a row) and the lengths of its texts, for each conversation."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    rows = turns.select(
        F.col("conv_id").cast("long"),
        F.struct(
            "turn", F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text)).alias("key"), F.length(text).alias("length")
        ).alias("turn"),
    )
    if conversations is not None:
        rows = rows.unionByName(conversations.select(F.col("conv_id").cast("long")), allowMissingColumns=True)
    # nulls come first in the order of turns, and collect_list leaves out conversations without any
    return (
        rows.where("conv_id IS NOT NULL")
        .groupBy("conv_id")
        .agg(F.array_sort(F.collect_list("turn"), _by_turn).alias("turns"))
        .select("conv_id", F.unhex(F.array_join("turns.key", "")).alias("path"), F.col("turns.length").alias("lengths"))
    )


def _by_turn(a, b):
    """Orders turns by number, a missing one first, and equal ones by key."""
    known_a, known_b = a["turn"].isNotNull().cast("int"), b["turn"].isNotNull().cast("int")
    same = F.when(a["key"] < b["key"], -1).when(a["key"] > b["key"], 1).otherwise(0)
    number = F.when(a["turn"] < b["turn"], -1).when(a["turn"] > b["turn"], 1).otherwise(same)
    return F.when(known_a != known_b, known_a - known_b).otherwise(number)


def _hashed(chunks: DataFrame) -> DataFrame:
    """skeleton and ends_sha256, from runs of ids that are hashed in rising order, one after another."""

    def hash_runs(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, digest = None, None
        for part in parts:
            for node, text in zip(part.column("skeleton").to_pylist(), part.column("ends").to_pylist()):
                if node == at:
                    digest.update(f",{text}".encode())
                    continue
                if digest:
                    yield pa.RecordBatch.from_pydict({"skeleton": [at], "ends_sha256": [digest.hexdigest()]})
                at, digest = node, hashlib.sha256(text.encode())
        if digest:
            yield pa.RecordBatch.from_pydict({"skeleton": [at], "ends_sha256": [digest.hexdigest()]})

    runs = chunks.select("skeleton", "conv_id", "ends").repartition("skeleton").sortWithinPartitions("skeleton", "conv_id")
    return runs.select("skeleton", "ends").mapInArrow(hash_runs, "skeleton long, ends_sha256 string")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each distinct sequence of first turns, the empty one (the root) included.

    ``turns`` has conv_id, turn, role and text. ``conversations`` may name
    further ``conv_id`` values, which count even if they have no turns.

    Returns conv_id (the smallest conversation that starts this way), depth
    (turns), parent_conv_id (that of the node one turn shorter, null for the
    root), n_convs, n_children, n_leaves (nodes without children below, itself
    included), saved_tokens (code points that storing each node's last text
    once saves in the subtree) and ends_sha256 (of the ids of conversations
    that end here, in rising order, joined by commas).

    A null role or text counts as empty, and a null ``turn`` comes first. Turns
    with equal numbers have a fixed order of their own; repeated rows are turns
    of their own. Turns without ``conv_id`` belong to no conversation. No
    conversations give no rows.
    """
    spark = turns.sparkSession
    ship_package(spark)
    shards = materialize(_paths(turns, conversations).repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id"))

    # one path for each partition
    splitters = shards.groupBy(F.spark_partition_id().alias("part")).agg(F.min("path").alias("path")).collect()
    skeleton: dict[tuple[int, bytes], int] = {}
    above = [0]
    for row in splitters:
        node = 0
        for i in range(0, len(row.path), KEY_BYTES):
            step = (node, bytes(row.path[i : i + KEY_BYTES]))
            if step not in skeleton:
                skeleton[step] = len(above)
                above.append(node)
            node = skeleton[step]
    shared = spark.sparkContext.broadcast(skeleton)

    def walk(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        steps = Walk(shared.value)
        some = False
        for part in parts:
            for conv_id, path, lengths in zip(*(part.column(c).to_pylist() for c in ("conv_id", "path", "lengths"))):
                steps.visit(conv_id, path, lengths)
                some = True
            yield from steps.batches(BATCH_ROWS)
        while some and steps.open:
            steps.close()
        yield from steps.batches(0)

    walked = materialize(shards.mapInArrow(walk, _WALKED_SQL))
    partial = walked.where("skeleton IS NOT NULL AND depth IS NOT NULL").groupBy("skeleton").agg(
        F.min("conv_id").alias("conv_id"),
        F.first("depth").alias("depth"),
        F.first("length").alias("length"),
        *(F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")),
    )
    ends = _hashed(walked.where("skeleton IS NOT NULL AND depth IS NULL"))
    nodes = {r.skeleton: r.asDict() for r in partial.join(ends, "skeleton", "left").collect()}
    for number in sorted(nodes, reverse=True):
        node = nodes[number]
        node["n_leaves"] = node["n_leaves"] or 1
        node["saved_tokens"] += (node["n_convs"] - 1) * node["length"]
        if number:
            parent = nodes[above[number]]
            parent["conv_id"] = min(parent["conv_id"], node["conv_id"]) if parent["conv_id"] is not None else node["conv_id"]
            parent["n_children"] += 1
            for c in ("n_convs", "n_leaves", "saved_tokens"):
                parent[c] += node[c]
    nothing = hashlib.sha256().hexdigest()
    finished = spark.createDataFrame(
        [
            (
                number, n["conv_id"], n["depth"], nodes[above[number]]["conv_id"] if number else None, n["n_convs"],
                n["n_children"], n["n_leaves"], n["saved_tokens"], n["ends_sha256"] or nothing,
            )
            for number, n in nodes.items()
        ],
        "skeleton long, conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, "
        "saved_tokens long, ends_sha256 string",
    )
    # the skeleton is small, as said above
    parents = F.broadcast(finished.select(F.col("skeleton").alias("parent"), F.col("conv_id").alias("found")))
    local = (
        walked.where("skeleton IS NULL")
        .join(parents, "parent", "left")
        .withColumns({"parent_conv_id": F.coalesce("parent_conv_id", "found"), "ends_sha256": F.col("ends")})
    )
    return local.select(*COLUMNS).unionByName(finished.select(*COLUMNS))
