"""Compresses vectors to one byte for each part, with codebooks learned by ball k-means.

Components become integers and every vector is cut into equal parts. Each part
position has a codebook of up to 256 entries, learned by Lloyd's rounds over
all vectors. From the second round on, most distances need not be computed:

* The parts assigned to an entry lie in a ball around it. Only entries whose
  distance from the centre is at most twice the ball's radius are neighbours;
  no part of the ball can move to any other entry.
* A part in the stable core, closer to its entry than half the way to the
  nearest neighbour, stays without further work.
* The rest of the ball falls into rings by the neighbours in reach. The parts
  of a ring are compared with the neighbours of that ring alone.

All arithmetic is on integers, so results equal a full search exactly.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pressroom.sources.store import SnapshotWriter, ship_package

# Integer steps of a component between 0 and 1.
STEPS = 1024

PARTS = 4
ENTRIES = 256
ROUNDS = 4

# Neighbours of the first ring; each next ring has up to this many times more.
RING_GROWTH = 4


class Codebook:
    """The entries of one part position, and how far they are from each other."""

    def __init__(self, entries: np.ndarray):
        self.entries = entries
        self.squares = (entries**2).sum(axis=1)
        gaps = np.stack([((entries - e) ** 2).sum(axis=1) for e in entries])
        np.fill_diagonal(gaps, -1)
        # every entry's neighbours, nearest first, without itself
        self.neighbours = np.argsort(gaps, axis=1, kind="stable")[:, 1:]
        self.gaps = np.take_along_axis(gaps, self.neighbours, axis=1)

    def among(self, parts: np.ndarray, entries: np.ndarray) -> np.ndarray:
        """The nearest of some entries, given in rising order; the first of equally near ones."""
        return entries[np.argmin(self.squares[entries] - 2 * (parts @ self.entries[entries].T), axis=1)]

    def errors(self, parts: np.ndarray, code: np.ndarray) -> np.ndarray:
        return ((parts - self.entries[code]) ** 2).sum(axis=1)

    def assign(self, parts: np.ndarray, code: np.ndarray | None) -> np.ndarray:
        """The nearest entry of each part; ``code`` holds its entry of the round before, if any."""
        if code is None:
            return self.among(parts, np.arange(len(self.entries)))
        out = code.copy()
        reach = 4 * self.errors(parts, code)
        order = np.argsort(code, kind="stable")
        bounds = np.searchsorted(code[order], np.arange(len(self.entries) + 1))
        for entry in np.flatnonzero(np.diff(bounds)):
            ball = order[bounds[entry] : bounds[entry + 1]]
            near = np.searchsorted(self.gaps[entry], reach[ball], side="right")
            inner, outer = 0, 1
            while inner < near.max():
                ring = ball[(near > inner) & (near <= outer)]
                if len(ring):
                    rivals = np.sort(np.append(self.neighbours[entry, :outer], entry))
                    out[ring] = self.among(parts[ring], rivals)
                inner, outer = outer, outer * RING_GROWTH
        return out


def _parts(vectors: pa.Array, width: int) -> list[np.ndarray]:
    """The integer parts of each vector, by position; a shorter vector ends in zeros."""
    length = np.diff(vectors.offsets.to_numpy())
    whole = np.zeros((len(vectors), width * PARTS), np.int64)
    whole[np.arange(width * PARTS) < length[:, None]] = vectors.flatten().to_numpy(zero_copy_only=False)
    # whole numbers below 2**53 are exact in floating point, where products are faster
    largest = int(np.abs(whole).max(initial=0))
    if 4 * width * (largest + 1) ** 2 < 1 << 53:
        whole = whole.astype(np.float64)
    return [whole[:, p * width : (p + 1) * width] for p in range(PARTS)]


def _assigned(state: DataFrame, codebooks: list[np.ndarray], width: int, first: bool) -> DataFrame:
    """``state`` with every vector's new entries in ``code``, one byte each, and its ``error``."""

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        books: dict[np.dtype, list[Codebook]] = {}
        for batch in batches:
            parts = _parts(batch.column("vector"), width)
            kind = parts[0].dtype
            if kind == np.float64 and max(np.abs(b).max() for b in codebooks) ** 2 * 4 * width >= 1 << 53:
                kind, parts = np.dtype(np.int64), [p.astype(np.int64) for p in parts]
            if kind not in books:
                books[kind] = [Codebook(b.astype(kind)) for b in codebooks]
            old = None if first else np.frombuffer(b"".join(batch.column("code").to_pylist()), np.uint8).reshape(-1, PARTS)
            codes = [b.assign(p, None if first else old[:, i].astype(np.int64)) for i, (b, p) in enumerate(zip(books[kind], parts))]
            error = sum(b.errors(p, c) for b, p, c in zip(books[kind], parts, codes)).astype(np.int64)
            packed = np.stack(codes, axis=1).astype(np.uint8)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("vec_id"),
                    batch.column("label"),
                    batch.column("vector"),
                    pa.array([row.tobytes() for row in packed], pa.binary()),
                    pa.array(error),
                ],
                names=["vec_id", "label", "vector", "code", "error"],
            )

    kinds = ", ".join(f"{c} {state.schema[c].dataType.simpleString()}" for c in ("vec_id", "label", "vector"))
    return state.mapInArrow(assign, f"{kinds}, code binary, error long")


def _recentred(state: DataFrame, codebooks: list[np.ndarray], width: int) -> list[np.ndarray]:
    """The codebooks with each entry moved to the mean of its parts, rounded down; unused ones stay."""
    entries = len(codebooks[0])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count, total = np.zeros(PARTS * entries, np.int64), np.zeros((PARTS * entries, width), np.int64)
        for batch in batches:
            codes = np.frombuffer(b"".join(batch.column("code").to_pylist()), np.uint8).reshape(-1, PARTS)
            for i, part in enumerate(_parts(batch.column("vector"), width)):
                place = codes[:, i].astype(np.int64) + i * entries
                order = np.argsort(place, kind="stable")
                used, first = np.unique(place[order], return_index=True)
                total[used] += np.add.reduceat(part[order].astype(np.int64), first, axis=0)
                count += np.bincount(place, minlength=len(count))
        used = np.flatnonzero(count)
        yield pa.RecordBatch.from_arrays(
            [pa.array(used), pa.array(count[used]), pa.array(list(total[used]), pa.list_(pa.int64()))],
            names=["place", "n", "total"],
        )

    sums = state.select("vector", "code").mapInArrow(add, "place long, n long, total array<long>")
    # one line for each entry that is used
    moved = sums.groupBy("place").agg(F.sum("n"), *(F.sum(F.col("total")[i].cast("decimal(38,0)")) for i in range(width)))
    out = [b.copy() for b in codebooks]
    for place, n, *total in moved.collect():
        out[place // entries][place % entries] = [int(t) // n for t in total]
    return out


def vector_codes(embeddings: DataFrame, rounds: int = ROUNDS, entries: int = ENTRIES) -> DataFrame:
    """One byte for each quarter of every vector, and what the compression loses.

    Returns vec_id, code (two hex digits for each part), error (squared
    distance between the vector's integers and its entries), label_error (the
    errors of all vectors with the same label, null being a label) and
    codebooks_sha256 (of all final entries).

    Vectors that are null or hold null or non-finite components take no part.
    Codebooks start from the vectors with the smallest ``vec_id``, a null one
    last; fewer vectors than ``entries`` make smaller codebooks. Shorter
    vectors end in zeros up to the longest length, rounded up to a multiple of
    four. Components so large that a squared distance could exceed 64 bits
    (from about 185,000 on in vectors of 64) count as the largest that can't.
    Repeated rows are vectors of their own.
    """
    if not 0 < entries <= 256:
        raise ValueError("a code byte tells 1 to 256 entries apart")
    spark = embeddings.sparkSession
    ship_package(spark)
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    kept = embeddings.where(finite)
    width = -(-(kept.agg(F.max(F.size("embedding"))).first()[0] or PARTS) // PARTS)
    most = math.isqrt((1 << 61) // (width * PARTS)) - 1
    steps = F.transform(
        "embedding", lambda x: F.greatest(F.least(F.floor(x.cast("double") * STEPS), F.lit(most)), F.lit(-most)).cast("int")
    )
    kept = kept.select("vec_id", "label", steps.alias("vector"))
    first = kept.orderBy(F.col("vec_id").asc_nulls_last(), "vector").limit(entries).collect()
    start = np.zeros((len(first), width * PARTS), np.int64)
    for row, r in zip(start, first):
        row[: len(r.vector)] = r.vector
    codebooks = [start[:, p * width : (p + 1) * width] for p in range(PARTS)]

    writer = SnapshotWriter(spark)
    state = kept
    for turn in range(rounds + 1 if len(first) else 0):
        if turn:
            codebooks = _recentred(state, codebooks, width)
        state = writer.write("vector_codes", _assigned(state, codebooks, width, first=not turn))
    if not len(first):
        state = state.withColumns({"code": F.lit(b""), "error": F.lit(0).cast("long")})

    digest = hashlib.sha256(",".join(str(x) for b in codebooks for x in b.ravel().tolist()).encode()).hexdigest()
    by_label = state.groupBy("label").agg(F.sum("error").alias("label_error")).withColumnRenamed("label", "of_label")
    return state.join(by_label, F.col("label").eqNullSafe(F.col("of_label"))).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256")
    )
