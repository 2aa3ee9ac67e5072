"""Best-fit packing of documents into sequences of a fixed number of tokens.

A sum-of-squares packer fills the sequences: pieces come largest first, and
each goes to the open sequence for which the squared counts of open sequences
per residual gap add up to least, so that gaps stay varied and later pieces
find one that they close.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pressroom.llm import batches, tokens
from pressroom.sources.store import materialize, ship_package

# Pieces that one task packs together. Each such bucket leaves about one sequence half filled.
BUCKET_PIECES = 32_768


def cut_documents(docs: DataFrame, tokenizer_path: str, capacity: int, end_id: int = 0) -> DataFrame:
    """Token pieces of every document: doc_id, piece, start, length, ids_crc32.

    A document's ids end with ``end_id``. Only one with more than ``capacity``
    ids is cut, every piece but the last being full. Null text counts as
    empty and gives one piece of one id; repeated rows give their own pieces.
    """
    ship_package(docs.sparkSession)

    def cut(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = tokens.word_tokenizer(tokenizer_path, False)
        for part in parts:
            for first, last in batches.slices(part.column(1), tokens.SLICE_BYTES):
                ids, starts = encoder.encode(part.column(1).slice(first, last - first))
                ids = np.insert(ids, starts[1:], end_id).astype("<u4")
                starts = starts + np.arange(len(starts))
                total = np.diff(starts)
                pieces = -(-total // capacity)
                row = np.repeat(np.arange(len(total)), pieces)
                piece = batches.ranges(np.zeros(len(total), np.int64), pieces)
                start = piece * capacity
                length = np.minimum(capacity, total[row] - start)
                begin = starts[row] + start
                view = memoryview(ids).cast("B")
                crc = [zlib.crc32(view[4 * a : 4 * b]) for a, b in zip(begin.tolist(), (begin + length).tolist())]
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column(0).slice(first, last - first).take(pa.array(row)),
                        pa.array(piece.astype(np.int32)),
                        pa.array(start),
                        pa.array(length),
                        pa.array(crc, pa.int64()),
                    ],
                    names=["doc_id", "piece", "start", "length", "ids_crc32"],
                )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        cut, f"doc_id {kind}, piece int, start long, length long, ids_crc32 long"
    )


def pack_lengths(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """The sequence of each piece, and its offset there.

    Moving a sequence from gap g to g - s changes the sum of squares by
    2 (N[g - s] - N[g] + 1), so the best gap has the largest N[g] - N[g - s].
    A sequence that becomes full no longer counts. The smallest gap wins ties.
    """
    sequence = np.empty(len(lengths), np.int64)
    offset = np.empty(len(lengths), np.int64)
    count = np.zeros(capacity + 1, np.int64)
    open_by_gap: list[list[int]] = [[] for _ in range(capacity + 1)]
    n_sequences = 0
    for i in np.argsort(-lengths, kind="stable").tolist():
        size = int(lengths[i])
        gain = np.where(count[size:] > 0, count[size:] - count[: capacity + 1 - size], -(len(lengths) + 1))
        gain[0] = count[size] or gain.min()  # a full sequence is not open
        gap = size + int(gain.argmax())
        if count[gap]:
            count[gap] -= 1
            chosen = open_by_gap[gap].pop()
        else:
            gap, chosen = capacity, n_sequences
            n_sequences += 1
        sequence[i], offset[i] = chosen, capacity - gap
        if gap > size:
            count[gap - size] += 1
            open_by_gap[gap - size].append(chosen)
    return sequence, offset


def pack(pieces: DataFrame, capacity: int, bucket_pieces: int = BUCKET_PIECES) -> DataFrame:
    """Adds ``sequence_id`` and ``offset`` to pieces that have a ``length`` of 1 to ``capacity``.

    Full pieces are sequences of their own. The others are dealt at random to
    buckets of about ``bucket_pieces``, each packed by one task. Every column
    and every row stays, repeated rows included.
    """
    ship_package(pieces.sparkSession)
    pieces = materialize(pieces.withColumn("_row", F.monotonically_increasing_id()))
    full = F.col("length") == capacity
    buckets = pieces.where(~full).count() // bucket_pieces + 1
    schema = pieces.withColumns({"sequence_id": F.lit(0).cast("long"), "offset": F.lit(0).cast("long")}).schema

    def fill(key: tuple, part: pd.DataFrame) -> pd.DataFrame:
        sequence, offset = pack_lengths(part["length"].to_numpy(), capacity)
        # even numbers are packed sequences, odd ones full pieces
        return part.assign(sequence_id=2 * (sequence * buckets + key[0]), offset=offset)

    packed = (
        pieces.where(~full)
        .groupBy(F.pmod(F.xxhash64("_row"), F.lit(buckets)).alias("_bucket"))
        .applyInPandas(fill, schema)
    )
    whole = pieces.where(full).withColumns({"sequence_id": 2 * F.col("_row") + 1, "offset": F.lit(0).cast("long")})
    return packed.unionByName(whole).drop("_row")


def pack_documents(docs: DataFrame, tokenizer_path: str, capacity: int = 2048) -> DataFrame:
    """Where the tokens of every document go: one row per piece, with its sequence and offset."""
    return pack(cut_documents(docs, tokenizer_path, capacity), capacity)
