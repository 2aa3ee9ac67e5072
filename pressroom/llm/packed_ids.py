"""Packed token-id matrices, ready for training.

Best-fit-decreasing packing: pieces come largest first, and each goes to the
open sequence with the least room that still holds it. A segment tree over
the amounts of room finds that sequence in a few steps. Tasks pack the
documents they read in windows of bounded size, so ids are never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from pressroom.llm import batches, tokens
from pressroom.sources.store import ship_package

# Token ids that a task holds before it packs them.
WINDOW_TOKENS = 4_000_000

# Sequences filled less than this wait for the next window of their task.
WELL_FILLED = 0.98

# Sequences in one batch of results.
BATCH_SEQUENCES = 512


class RoomTree:
    """Finds the smallest amount of room, at least ``size``, that some open sequence has."""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.open = [0] * (2 * self.leaves)  # sequences below each node

    def add(self, room: int, change: int) -> None:
        node = room + self.leaves
        while node:
            self.open[node] += change
            node >>= 1

    def best(self, size: int) -> int | None:
        node = size + self.leaves
        while not self.open[node]:
            while node & 1:  # a right child: nothing larger below its parent
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node if self.open[2 * node] else 2 * node + 1
        return node - self.leaves


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """The sequence of each piece, and its offset there."""
    sequence, offset = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    tree, with_room, n_sequences = RoomTree(capacity), [[] for _ in range(capacity + 1)], 0
    for i in np.argsort(-lengths, kind="stable").tolist():
        size = int(lengths[i])
        room = tree.best(size)
        if room is None:
            room, chosen = capacity, n_sequences
            n_sequences += 1
        else:
            tree.add(room, -1)
            chosen = with_room[room].pop()
        sequence[i], offset[i] = chosen, capacity - room
        if room > size:
            tree.add(room - size, 1)
            with_room[room - size].append(chosen)
    return sequence, offset


class Pieces:
    """Pieces of documents whose ids lie one after another in ``ids``."""

    def __init__(self, doc_ids: pa.Array, piece: np.ndarray, length: np.ndarray, ids: np.ndarray):
        self.doc_ids, self.piece, self.length, self.ids = doc_ids, piece, length, ids

    def take(self, rows: np.ndarray) -> Pieces:
        first = np.cumsum(self.length) - self.length
        ids = self.ids[batches.ranges(first[rows], self.length[rows])]
        return Pieces(self.doc_ids.take(pa.array(rows)), self.piece[rows], self.length[rows], ids)

    @staticmethod
    def joined(parts: list[Pieces]) -> Pieces:
        return Pieces(
            pa.concat_arrays([p.doc_ids for p in parts]),
            *(np.concatenate([getattr(p, k) for p in parts]) for k in ("piece", "length", "ids")),
        )


def _cut(doc_ids: pa.Array, ids: np.ndarray, starts: np.ndarray, capacity: int, end_id: int) -> Pieces:
    ids = np.insert(ids, starts[1:], end_id)
    total = np.diff(starts) + 1
    pieces = -(-total // capacity)
    row = np.repeat(np.arange(len(total)), pieces)
    piece = batches.ranges(np.zeros(len(total), np.int64), pieces)
    return Pieces(doc_ids.take(pa.array(row)), piece, np.minimum(capacity, total[row] - piece * capacity), ids)


def _matrices(pieces: Pieces, sequence: np.ndarray, offset: np.ndarray, capacity: int, pad_id: int, first_id: int):
    """Batches of finished sequences; ``sequence`` numbers them from 0 without gaps."""
    order = np.lexsort((offset, sequence))
    pieces, sequence, offset = pieces.take(order), sequence[order], offset[order]
    token_at = np.concatenate([[0], np.cumsum(pieces.length)])
    n = int(sequence[-1]) + 1 if len(sequence) else 0
    for low in range(0, n, BATCH_SEQUENCES):
        high = min(low + BATCH_SEQUENCES, n)
        a, b = np.searchsorted(sequence, [low, high])
        matrix = np.full((high - low) * capacity, pad_id, np.int32)
        length = pieces.length[a:b]
        matrix[batches.ranges((sequence[a:b] - low) * capacity + offset[a:b], length)] = pieces.ids[token_at[a] : token_at[b]]
        each = np.bincount(sequence[a:b] - low, minlength=high - low)
        ends = np.concatenate([[0], np.cumsum(each)]).astype(np.int32)
        used = np.add.reduceat(length, ends[:-1])
        bounds = np.insert(offset[a:b], ends[1:], used).astype(np.int32)
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(first_id + np.arange(low, high)),
                pa.ListArray.from_arrays(pa.array(np.arange(high - low + 1, dtype=np.int32) * capacity), pa.array(matrix)),
                pa.ListArray.from_arrays(pa.array(ends + np.arange(len(ends), dtype=np.int32)), pa.array(bounds)),
                pa.ListArray.from_arrays(pa.array(ends), pa.array(offset[a:b].astype(np.int32))),
                pa.ListArray.from_arrays(pa.array(ends), pieces.doc_ids.slice(a, b - a)),
                pa.ListArray.from_arrays(pa.array(ends), pa.array(pieces.piece[a:b].astype(np.int32))),
            ],
            names=["sequence_id", "input_ids", "cumulative_lengths", "position_resets", "doc_ids", "pieces"],
        )


def packed_matrices(
    docs: DataFrame, tokenizer_path: str, end_id: int, capacity: int = 2048, pad_id: int | None = None
) -> DataFrame:
    """The ids of all documents as rows of exactly ``capacity`` ids.

    ``cumulative_lengths`` starts with 0 and ends with the ids in use; what
    follows them is ``pad_id`` (``end_id`` unless given). ``position_resets``
    says where position numbers start again at 0, once for each segment, and
    ``doc_ids`` and ``pieces`` name the segments. Every document ends with
    ``end_id``; a longer one is cut into pieces that hold all its ids in
    order. Null text counts as empty; repeated rows are packed each.
    """
    ship_package(docs.sparkSession)
    pad = end_id if pad_id is None else pad_id

    def pack(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = tokens.word_tokenizer(tokenizer_path, True)
        held, n_held = [], 0
        next_id = TaskContext.get().partitionId() << 40

        def emit(last: bool) -> Iterator[pa.RecordBatch]:
            nonlocal held, n_held, next_id
            pieces = Pieces.joined(held)
            sequence, offset = best_fit_decreasing(pieces.length, capacity)
            ready = np.bincount(sequence, pieces.length) >= (0 if last else WELL_FILLED * capacity)
            now = ready[sequence]
            rest = pieces.take(np.flatnonzero(~now))
            held, n_held = [rest], 0
            number = np.cumsum(ready) - 1
            chosen = np.flatnonzero(now)
            yield from _matrices(pieces.take(chosen), number[sequence[chosen]], offset[chosen], capacity, pad, next_id)
            next_id += int(ready.sum())

        for part in parts:
            for first, last in batches.slices(part.column(1), tokens.SLICE_BYTES):
                ids, starts = encoder.encode(part.column(1).slice(first, last - first))
                held.append(_cut(part.column(0).slice(first, last - first), ids, starts, capacity, end_id))
                n_held += len(ids)
                if n_held >= WINDOW_TOKENS:
                    yield from emit(last=False)
        if held:
            yield from emit(last=True)

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        pack,
        "sequence_id long, input_ids array<int>, cumulative_lengths array<int>, position_resets array<int>, "
        f"doc_ids array<{kind}>, pieces array<int>",
    )
