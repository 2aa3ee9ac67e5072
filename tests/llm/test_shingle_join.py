"""Which documents the near-copy join compares."""

from __future__ import annotations

import random

import pytest

from pressroom.llm import shingle_join
from pressroom.llm.components import components


def _words(rng: random.Random, n: int) -> list[str]:
    return [f"w{rng.randrange(50_000)}" for _ in range(n)]


@pytest.mark.parametrize("width,percent", [(3, 90), (5, 80)])
def test_a_common_passage_brings_no_documents_together(spark, width, percent):
    rng = random.Random(3)
    passage = _words(rng, 100)
    texts = [passage + _words(rng, 150) for _ in range(600)]
    # near copies of the first ten documents, which must still meet
    texts += [t[:-2] + _words(rng, 2) for t in texts[:10]]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    described = shingle_join._describe(docs, width, shingle_join._groups(percent))
    sets = shingle_join._distinct_sets(described).checkpoint()
    blocks = components(shingle_join.candidates(sets, percent)).join(sets, "node").select("root", "smallest").toPandas()
    assert sorted(map(sorted, blocks.groupby("root").smallest.apply(list))) == [[i, 600 + i] for i in range(10)]
    found = {r.doc_id: r.component_id for r in shingle_join.near_copies(docs, width, percent).collect()}
    assert found == {i: i % 600 for i in range(610)}


def test_large_groups_of_one_key_are_split_and_stay_connected(spark, monkeypatch):
    monkeypatch.setattr(shingle_join, "TILE_SETS", 7)
    monkeypatch.setattr(shingle_join, "SETS_TOGETHER", 20)
    rng = random.Random(4)
    base = _words(rng, 300)
    texts = [" ".join(base[:i] + ["other"] + base[i + 1 :]) for i in range(60)] + [" ".join(_words(rng, 300))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.component_id for r in shingle_join.near_copies(docs).collect()}
    assert found == {i: 0 if i < 60 else i for i in range(61)}


def test_similar_sets_reach_the_least_agreement():
    assert shingle_join.least_agreement(96, 100) == 96
    assert 40 < shingle_join.least_agreement(96, 80) < shingle_join.least_agreement(96, 90) < 90
