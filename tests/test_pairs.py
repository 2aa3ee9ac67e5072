"""Pairs of headlines and vectors: repeated headlines, and scores by tiles."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from pressroom.config import Settings
from pressroom.operators import pairs
from tests import pyref

# made-up headlines; some rows repeat one, in other letter case too
HEADLINES = ["Acme compra a Beta", "ACME compra a Beta", "Acme compra a Beta", "Acme compra Beta", "Gama vende a Delta",
             "Gama vende a Delta", "", None, "Banco Central sobe juros"]


def test_repeated_headlines_keep_every_pair(spark):
    df = spark.createDataFrame([(f"n{i}", h) for i, h in enumerate(HEADLINES)], "id string, title string")
    left = pairs.pair_side(df, "l", "id", None, "title")
    right = pairs.pair_side(df, "r", "id", None, "title")
    alike = {(f"n{i}", f"n{j}") for i, a in enumerate(HEADLINES) for j, b in enumerate(HEADLINES)
             if pyref.trigram_sim(a, b) >= 0.55}
    once = [tuple(r) for r in pairs.title_matches(left, right, Settings(), 0.55, self_join=True).collect()]
    assert sorted(once) == sorted((a, b) for a, b in alike if a < b)
    both = [tuple(r) for r in pairs.title_matches(left, right, Settings(), 0.55).collect()]
    assert sorted(both) == sorted(alike)


def test_trigrams_compared_in_portions(monkeypatch):
    monkeypatch.setattr(pairs, "_PAIR_TRIGRAMS", 5)
    codes = {g: i for i, g in enumerate(sorted({g for h in HEADLINES for g in pyref.trigrams(h)}))}
    side = pd.DataFrame({"tri": [[codes[g] for g in sorted(pyref.trigrams(h))] for h in HEADLINES]})
    got = pairs._tile_trigrams(side, side.iloc[:4])
    assert got.tolist() == [[pyref.trigram_sim(a, b) for b in HEADLINES[:4]] for a in HEADLINES]


def test_headlines_that_share_few_trigrams_score_nothing(monkeypatch):
    monkeypatch.setattr(pairs, "_BUCKETS", 8)
    monkeypatch.setattr(pairs, "_TITLE_PAIRS", 3)
    codes = {g: i for i, g in enumerate(sorted({g for h in HEADLINES for g in pyref.trigrams(h)}))}
    side = pd.DataFrame({"tri": [[codes[g] for g in sorted(pyref.trigrams(h))] for h in HEADLINES]})
    exact = [[pyref.trigram_sim(a, b) for b in HEADLINES[:7]] for a in HEADLINES]
    assert pairs._title_scores(side, side.iloc[:7], 0).tolist() == exact
    got = pairs._title_scores(side, side.iloc[:7], 0.55).tolist()
    assert [[g if e >= 0.55 else 0 for g, e in zip(*rows)] for rows in zip(got, exact)] == [[e if e >= 0.55 else 0 for e in row] for row in exact]
    assert pairs._title_scores(side, side.iloc[6:8], 0.55).tolist() == [[0, 0]] * len(HEADLINES)


def test_each_row_is_dealt_to_one_tile(spark, monkeypatch):
    monkeypatch.setattr(pairs, "TILE_ROWS", 10)
    dealt = []
    pack = type(spark.range(0)).mapInArrow
    monkeypatch.setattr(type(spark.range(0)), "mapInArrow", lambda df, *a, **k: dealt.append(df.count()) or pack(df, *a, **k))
    # made-up headlines of one pattern, so that all of them are alike
    df = spark.createDataFrame([(f"n{i:02}", f"Banco {chr(97 + i % 26)}{i} anuncia novo presidente") for i in range(45)], "id string, title string")
    left, right = (pairs.pair_side(df, side, "id", None, "title") for side in "lr")
    found = pairs.closest_pairs(left, right, 0.62, 0.55)
    assert sorted((r.l_id, r.r_id) for r in found.collect()) == [(f"n{i:02}", f"n{i:02}") for i in range(45)]
    assert dealt == [45, 45]
