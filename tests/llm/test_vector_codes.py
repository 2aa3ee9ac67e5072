"""Vector codes against a full search in every round, on made-up vectors."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest

from pressroom.llm.vector_codes import Codebook, vector_codes

SCHEMA = "vec_id long, embedding array<float>, label int, code string, error double, vector string"


def _plain(vectors: np.ndarray, entries: int, rounds: int):
    """Codes, errors and codebooks by comparing every part with every entry."""
    whole = np.floor(vectors.astype(np.float64) * 1024).astype(np.int64)
    parts = np.split(whole, 4, axis=1)
    books = [p[:entries].copy() for p in parts]
    for turn in range(rounds + 1):
        gaps = [((p[:, None, :] - b[None]) ** 2).sum(axis=2) for p, b in zip(parts, books)]
        codes = [g.argmin(axis=1) for g in gaps]
        if turn < rounds:
            for p, b, c in zip(parts, books, codes):
                for k in set(c.tolist()):
                    b[k] = p[c == k].sum(axis=0) // (c == k).sum()
    errors = sum(g.min(axis=1) for g in gaps)
    digest = hashlib.sha256(",".join(str(x) for b in books for x in b.ravel()).encode()).hexdigest()
    return ["".join(f"{c[i]:02x}" for c in codes) for i in range(len(whole))], errors, digest


@pytest.mark.parametrize("scale", [1.0, 10_000.0])
def test_codes_equal_a_full_search(spark, scale):
    rng = np.random.default_rng(3)
    # groups of close vectors, copies, and some far away
    vectors = (rng.normal(size=(12, 8))[rng.integers(0, 12, 600)] + rng.normal(size=(600, 8)) * 0.05).astype(np.float32)
    vectors[50:90] = vectors[7]
    vectors = (vectors * scale).astype(np.float32)
    rows = [(i, v.tolist(), i % 3 or None, "", 0.0, "") for i, v in enumerate(vectors)]
    got = vector_codes(spark.createDataFrame(rows, SCHEMA).repartition(5), entries=40).orderBy("vec_id").collect()
    codes, errors, digest = _plain(vectors, 40, 4)
    assert [r.code for r in got] == codes
    assert [r.error for r in got] == errors.tolist()
    assert {r.codebooks_sha256 for r in got} == {digest}
    for label in range(3):
        assert {r.label_error for r in got if r.vec_id % 3 == label} == {errors[label::3].sum()}


def test_balls_leave_out_only_entries_that_cannot_win():
    rng = np.random.default_rng(5)
    entries, parts = rng.integers(-50, 50, (60, 3)), rng.integers(-60, 60, (4000, 3))
    entries[9] = entries[4]
    book, nearest = Codebook(entries), ((parts[:, None] - entries[None]) ** 2).sum(axis=2).argmin(axis=1)
    assert (book.assign(parts, None) == nearest).all()
    # from the right entries, and from arbitrary ones
    assert (book.assign(parts, nearest) == nearest).all()
    assert (book.assign(parts, rng.integers(0, 60, 4000)) == nearest).all()


def test_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(1, [0.5] * 8), (1, [0.5] * 8), (2, None), (3, [nan] * 8), (4, [inf] * 8), (5, [None] * 8), (None, [1.0] * 8), (6, [0.25]), (7, [])]
    docs = spark.createDataFrame([(i, v, None, "", 0.0, "") for i, v in rows], SCHEMA)
    got = vector_codes(docs).collect()
    # equal entries may start twice, and the first of them wins
    assert sorted((r.vec_id or 0, r.code, r.error) for r in got) == [
        (0, "04040404", 0), (1, "00000000", 0), (1, "00000000", 0), (6, "02020202", 0), (7, "03020202", 0)
    ]
    assert vector_codes(docs.where("false")).count() == 0
    assert vector_codes(docs.where("vec_id = 7")).first().code == "00000000"
