"""Exact percentiles of scores, from counts alone."""

from __future__ import annotations

import numpy as np
import pytest

from pressroom.operators.diagnostics import exact_distribution

FRACTIONS = {"p10": 0.1, "p50": 0.5, "p99": 0.99}


@pytest.mark.parametrize("scores", [
    [], [0.25], [-1.0, 1.0], [0.0] * 90 + [0.5] * 10,
    np.random.default_rng(1).uniform(-1, 1, 501).tolist() + [0.3] * 200,
    np.random.default_rng(2).uniform(0.3, 0.30009, 100).tolist(),
])
def test_percentiles_equal_a_plain_sort(spark, scores):
    rows = spark.createDataFrame([(v,) for v in [*scores, None]], "score double")
    got = exact_distribution(rows, "score", FRACTIONS).first().asDict()
    if not scores:
        assert set(got.values()) == {None}
        return
    want = {n: np.quantile(scores, p) for n, p in FRACTIONS.items()} | {"media": np.mean(scores), "maximo": max(scores)}
    assert got == pytest.approx(want, abs=1e-12)
