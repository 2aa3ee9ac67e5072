"""The mix of sources: exact shares, permutations, and texts against the counts, on made-up rows."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pressroom.llm import mixing

SCHEMA = "doc_id long, text string, source string, row long, size string, words int, n double"


def _docs(spark, sizes):
    """Documents of distinct words; source and number of words are given."""
    rows = [(i, " ".join(f"w{i}x{j}" for j in range(n)) if n else None, s, 0, "", 1, 0.0) for i, (s, n) in enumerate(sizes)]
    return spark.createDataFrame(rows, SCHEMA)


@given(st.integers(1, 300), st.integers(0, 2**40))
@settings(max_examples=60, deadline=None)
def test_permutations_hold_every_index_once_and_can_be_undone(size, key):
    index = np.arange(size)
    there = mixing.permuted(index, size, key)
    assert sorted(there.tolist()) == index.tolist()
    assert mixing.permuted(there, size, key, back=True).tolist() == index.tolist()


def test_what_a_source_cannot_give_is_shared_again():
    # 5 : 2 : 1 of 1000 would be 625, 250, 125; the first has 100 words, so 300 at most
    got = mixing.targets(np.array([100, 500, 400]), np.array([5.0, 2.0, 1.0]))
    assert got.tolist() == pytest.approx([300, 1400 / 3, 700 / 3])
    assert mixing.targets(np.array([0, 0]), np.array([5.0, 2.0])).tolist() == [0, 0]


@given(st.lists(st.integers(0, 400), min_size=1, max_size=6), st.integers(1, 50), st.integers(1, 9))
@settings(max_examples=80, deadline=None)
def test_places_hold_exactly_the_wanted_words(words, block_words, seed):
    words = np.array(words)
    recipe = mixing.Recipe(words, mixing.targets(words, np.resize([5.0, 2.0, 1.0], len(words))), block_words, 7, seed)
    for s, (blocks, places) in enumerate(zip(recipe.blocks, recipe.places)):
        total = 0
        for turn in range(places):
            block = mixing.permuted([turn % blocks], [blocks], recipe.keys(np.array([s]), np.array([turn // blocks])))[0]
            held = recipe.last_block[s] if block == blocks - 1 else block_words
            total += min(held, recipe.cut[s]) if turn == places - 1 else held
        assert total == round(recipe.target[s])


def test_shares_and_texts_agree(spark):
    sizes = [("b", 40), ("b", 0), ("a", 7), ("c", 300), ("a", 5), (None, 90), ("c", 1), ("b", 33), (None, 0), ("é", 64)]
    docs = _docs(spark, sizes)
    shares = mixing.mixed_shares(docs, block_words=8, shard_blocks=10).collect()
    assert sorted(r.doc_id for r in shares) == list(range(len(sizes)))
    of_source, taken = Counter(), Counter()
    for r in shares:
        source, n = sizes[r.doc_id]
        assert r["size"] == n and r.source_size == sum(m for s, m in sizes if s == source)
        assert 0 <= r.taken <= 3 * n
        of_source[source] += r.taken
        taken[r.doc_id] = r.taken
    for r in shares:
        assert abs(of_source[sizes[r.doc_id][0]] - r.target) <= 0.5

    places = mixing.mixed_texts(docs, block_words=8, shard_blocks=10).collect()
    words = Counter(w for p in places for w in p.text.split(" "))
    assert max(words.values()) <= 3
    found = Counter()
    for word, n in words.items():
        found[int(word[1:].split("x")[0])] += n
    assert found == +taken
    slots = {}
    for p in places:
        slots.setdefault(p.shard, []).append(p.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sorted(map(len, slots.values()), reverse=True)[:-1] == [10] * (len(slots) - 1)


def test_reruns_and_other_partitions_agree(spark):
    docs = _docs(spark, [("ab"[i % 2], i % 40) for i in range(120)])
    first = sorted(map(tuple, mixing.mixed_shares(docs, block_words=8, shard_blocks=10).collect()))
    again = sorted(map(tuple, mixing.mixed_shares(docs.repartition(5), block_words=8, shard_blocks=10).collect()))
    assert first == again


def test_empty_tables_repeated_rows_and_null_ids(spark):
    docs = _docs(spark, [("a", 20), ("b", 9)])
    assert mixing.mixed_shares(docs.where("false")).count() == 0
    assert mixing.mixed_texts(docs.where("false")).count() == 0
    repeated = docs.union(docs).selectExpr("nullif(doc_id, 1) AS doc_id", "text", "source")
    shares = mixing.mixed_shares(repeated, block_words=4).collect()
    assert len(shares) == 4 and sum(r.taken for r in shares) == 58
    no_words = docs.selectExpr("doc_id", "' ' AS text", "source")
    assert [r.taken for r in mixing.mixed_shares(no_words).collect()] == [0, 0]
