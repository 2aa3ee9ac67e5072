"""The trie of conversations against a plain dictionary of beginnings. All turns are made up for the test."""

from __future__ import annotations

import hashlib
from collections import defaultdict

import numpy as np

from pressroom.llm import prefix_trie as trie

SCHEMA = "conv_id long, turn long, role string, text string, path string, lengths int, parent long"


def _plain(conversations: dict[int, tuple]) -> list[tuple]:
    members, ends, below = defaultdict(list), defaultdict(list), defaultdict(list)
    for conv_id, turns in sorted(conversations.items()):
        ends[turns].append(conv_id)
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv_id)
    leaves, saved = {}, {}
    for path in sorted(members, key=len, reverse=True):
        leaves[path] = sum(leaves[b] for b in below[path]) or 1
        saved[path] = sum(saved[b] for b in below[path])
        if path:
            saved[path] += (len(members[path]) - 1) * len(path[-1][1])
            below[path[:-1]].append(path)
    return sorted(
        (
            m[0], len(p), members[p[:-1]][0] if p else -1, len(m), len(below[p]), leaves[p], saved[p],
            hashlib.sha256(",".join(map(str, ends[p])).encode()).hexdigest(),
        )
        for p, m in members.items()
    )


def _found(*tables) -> list[tuple]:
    return sorted(map(tuple, trie.prefix_trie(*tables).fillna(-1, ["parent_conv_id"]).collect()))


def _table(spark, conversations: dict[int, tuple]):
    rows = [(c, i, role, text, "", 1, 1) for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]
    return spark.createDataFrame(rows, SCHEMA).repartition(4)


def test_trie_equals_a_plain_one(spark, monkeypatch):
    monkeypatch.setattr(trie, "CHUNK_IDS", 7)
    rng = np.random.default_rng(1)
    turns = [("user", "hi"), ("assistant", "ça va 🙂"), ("user", ""), ("", "user")]
    conversations = {int(c): tuple(turns[i] for i in rng.integers(0, 4, rng.integers(1, 7))) for c in rng.permutation(900)}
    # a very common conversation, and a long one that starts like it
    conversations |= {c: (turns[0], turns[1]) for c in range(1000, 1400)}
    conversations[2000] = (turns[0], turns[1]) + (turns[2],) * 700
    assert _found(_table(spark, conversations)) == _plain(conversations)


def test_conversations_without_turns_are_members_of_the_root(spark):
    turns = _table(spark, {5: (("user", "a"),), 7: (("user", "a"), ("user", "b"))})
    ids = spark.createDataFrame([(3,), (5,), (9,), (None,)], "conv_id long")
    assert _found(turns, ids) == _plain({3: (), 9: (), 5: (("user", "a"),), 7: (("user", "a"), ("user", "b"))})
    assert _found(turns.where("false"), ids) == _plain({3: (), 5: (), 9: ()})
    assert _found(turns.where("false")) == []


def test_nulls_repeated_rows_and_order_of_turns(spark):
    rows = [(1, 2, "user", "late"), (1, None, None, "first"), (1, 1, "user", None), (1, 1, "user", None), (None, 1, "user", "x")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    assert _found(turns) == _plain({1: (("", "first"), ("user", ""), ("user", ""), ("user", "late"))})
