"""Corpus operators against brute-force versions, round trips and held-out accuracy, on made-up rows."""

from __future__ import annotations

import hashlib
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from pressroom.llm import (
    best_fit,
    decontaminate,
    language,
    licenses,
    packed_ids,
    personal_data,
    sharding,
    shingle_join,
    token_counts,
    tokens,
    vector_search,
)
from pressroom.llm.jobs import tokenizer_file

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, _row long, score double"
WORDS = "alpha bravo charlie delta echo foxtrot golf hotel india juliet kilo lima mike november".split()


def _text(seed: int, n: int) -> str:
    return " ".join(np.random.default_rng(seed).choice(WORDS, n).tolist())


# Made-up documents: copies, near copies, repeated rows, nulls, and text without words or letters.
TEXTS = [
    (1, _text(1, 80)),
    (2, _text(1, 80)),
    (3, _text(1, 80) + " extra"),
    (4, _text(2, 300)),
    (4, _text(2, 300)),
    (None, _text(3, 40)),
    (None, None),
    (6, None),
    (7, ""),
    (8, " \n\t "),
    (9, "two words"),
    (10, "x" * 30_000),
    (11, "Mail a@b.example.com or +1 (988) 555-2485, card 4041 8949 7460 8795 at 10.0.0.255 and 1.2.3.999"),
    (12, "Released under the MIT License. Licensed under the Apache License, Version 2.0.\n日本語 ü CC BY"),
    (13, "12 34 !!"),
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "en" if t and len(t) > 50 else None, "s", len(t or ""), 1, 0.5) for i, t in TEXTS]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def benchmark(spark):
    items = [(1, _text(2, 40)), (2, None), (3, ""), (4, "two words"), (5, _text(77, 30))]
    return spark.createDataFrame(items, "item_id long, text string")


def _key(row):
    return tuple((v is None, v) for v in row)


def test_empty_tables_give_empty_results(spark, docs, benchmark, tmp_path):
    none = docs.where("false")
    path = tokenizer_file("byte_bpe_50k.json")
    results = [
        personal_data.find_spans(none),
        personal_data.redact(none),
        shingle_join.near_copies(none),
        shingle_join.without_near_copies(none),
        best_fit.pack_documents(none, tokenizer_file("word_bpe_49k.json")),
        language.identify(none),
        language.in_known_language(none),
        decontaminate.find_leaks(none, benchmark),
        decontaminate.without_leaks(none, benchmark.where("false")),
        sharding.assign(none, 3, str(tmp_path / "map")),
        packed_ids.packed_matrices(none, path, 50_256),
        token_counts.count_tokens(none, path),
        licenses.find_licenses(none),
        vector_search.nearest(spark.createDataFrame([], "vec_id long, embedding array<float>"), F.lit(True)),
    ]
    assert [r.count() for r in results] == [0] * len(results)


def test_spans_of_known_forms_match_plain_patterns(docs):
    forms = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([\x20-]?[0-9])+",
        "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    }

    def valid(kind, value):
        digits = [int(c) for c in re.sub("[^0-9]", "", value)]
        if kind == "card":
            worth = sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(reversed(digits)))
            return 12 <= len(digits) <= 19 and worth % 10 == 0
        if kind == "ip":
            return all(int(part) <= 255 for part in value.split("."))
        return kind == "email" or 9 <= len(digits) <= 15

    want = []
    for doc_id, text in TEXTS:
        spans = [
            (m.start(), n, f"{kind}:{m.start()}:{m.end()}")
            for n, (kind, form) in enumerate(forms.items())
            for m in re.finditer(form, text or "")
            if valid(kind, m[0])
        ]
        want.append((doc_id, hashlib.sha256(",".join(s for *_, s in sorted(spans)).encode()).hexdigest()))
    got = [tuple(r) for r in personal_data.find_spans(docs).select("doc_id", "base_sha256").collect()]
    assert sorted(got, key=_key) == sorted(want, key=_key)


def test_learned_contexts_discover_unknown_identifiers(spark):
    # made-up customer numbers after the words that precede made-up addresses
    rows = [(i, f"Please note customer number: u{i}@mail.example.com ok") for i in range(60)]
    rows += [(100 + i, f"Please note customer number: ZX-{i:05d} and more") for i in range(20)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: r.spans for r in personal_data.find_spans(docs).collect()}
    assert found[100] == "id:29:37"
    clean = {r.text for r in personal_data.redact(docs).collect()}
    assert clean == {"Please note customer number: <email> ok", "Please note customer number: <id> and more"}


def test_seeds_of_every_form_teach_their_context(spark):
    # made-up phone numbers, cards with spaces and addresses without digits, and customer numbers after the same words
    cards = ["4041 8949 7460 8795", "7536 7841 2781 3050", "4845 1681 1440 7329"]
    rows = [f"please call hotline number: +1 (988) 555-{i:04d} now" for i in range(10, 20)]
    rows += [f"she paid with card: {card} now" for card in cards]
    rows += [f"write to our desk: {name}@mail.example.com now" for name in WORDS]
    unknown = ["please call hotline number: QX-40017 now", "she paid with card: QX-40018 now", "write to our desk: QX-40019 now"]
    docs = spark.createDataFrame(list(enumerate(rows + unknown)), "doc_id long, text string")
    clean = [r.text for r in personal_data.redact(docs).orderBy("doc_id").collect()]
    assert clean[len(rows) :] == [text[: text.index("QX")] + "<id> now" for text in unknown]


def test_contexts_count_the_same_in_a_large_corpus(spark):
    # made-up addresses and customer numbers; 1200 contexts of four addresses each, and one number
    names = ["".join(WORDS[int(c)][0] for c in f"{i:04d}") for i in range(1200)]
    rows = [f"ask {name} desk: {name}{k}@mail.example.com now" for name in names for k in range(4)]
    rows += [f"ask {names[-1]} desk: QX-40017 now", f"ask {names[0]} desk: QX-40018 now"]
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    found = {r.doc_id: r.spans for r in personal_data.find_spans(docs).where(f"doc_id >= {len(rows) - 2}").collect()}
    assert found == {len(rows) - 2: "id:15:23", len(rows) - 1: "id:15:23"}


def test_redaction_replaces_every_reported_span(spark):
    # made-up numbers: cards side by side, a card before other digits, a phone before a card
    rows = [
        (1, "ü paid with 7536784127813050 4845168114407329 today", "ü paid with <card> <card> today"),
        (2, "card 4041894974608795 12, mail a@b.example.com", "card <card> 12, mail <email>"),
        (3, "+1 (988) 555-2485 4041894974608795 10.0.0.255", "<phone> <card> <ip>"),
        (4, None, None),
        (5, "nothing in here", "nothing in here"),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string, clean string")
    assert [r.text for r in personal_data.redact(docs).orderBy("doc_id").collect()] == [clean for *_, clean in rows]
    for r in personal_data.find_spans(docs).collect():
        _, text, clean = rows[r.doc_id - 1]
        for kind, start, end in reversed([s.split(":") for s in r.spans.split(",") if s]):
            text = f"{text[:int(start)]}<{kind}>{text[int(end):]}"
        assert (text or None) == clean


def test_vector_search_matches_all_products(spark):
    rng = np.random.default_rng(4)
    vectors = [(i, v.tolist()) for i, v in enumerate(rng.normal(0, 0.2, (400, 8)))]
    vectors += [(7, vectors[7][1]), (500, None), (501, [None] * 8), (502, [float("nan")] * 8), (None, [1.0] * 8)]
    got = vector_search.nearest(spark.createDataFrame(vectors, "vec_id long, embedding array<double>"), F.col("vec_id") % 50 == 0)
    ids, matrix = zip(*[(i, v) for i, v in vectors[:401]])
    ids, matrix = np.array(ids), np.floor(256 * np.array(matrix)).astype(int)
    want = []
    for q in np.flatnonzero(ids % 50 == 0):
        scores = matrix @ matrix[q]
        best = [j for j in np.lexsort((ids, -scores)) if j != q][:5]
        want += [(ids[q], rank, ids[j], scores[j]) for rank, j in enumerate(best, 1)]
    assert sorted(map(tuple, got.collect())) == sorted(want)


@pytest.mark.parametrize("width,percent", [(3, 90), (5, 80)])
def test_near_copies_match_all_pairs(docs, width, percent):
    sets = []
    for _, text in TEXTS:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = {tuple(words[i : i + width]) for i in range(len(words) - width + 1)}
        sets.append(runs or ({tuple(words)} if words else set()))
    group = list(range(len(TEXTS)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and 100 * len(a & b) >= percent * len(a | b):
                group = [group[j] if g == group[i] else g for g in group]
    smallest = {g: min((i for (i, _), h in zip(TEXTS, group) if h == g and i is not None), default=None) for g in group}
    want = [(i, len(s), smallest[g]) for (i, _), s, g in zip(TEXTS, sets, group)]
    got = [tuple(r) for r in shingle_join.near_copies(docs, width, percent).collect()]
    assert sorted(got, key=_key) == sorted(want, key=_key)
    kept = shingle_join.without_near_copies(docs, width, percent)
    assert kept.columns == docs.columns
    assert kept.count() == len({g for g, s in zip(group, sets) if s}) + sum(not s for s in sets)


def test_packing_keeps_every_id_in_place(docs):
    path, capacity = tokenizer_file("word_bpe_49k.json"), 64
    rows = best_fit.pack_documents(docs, path, capacity).toPandas()
    tokenizer = tokens.load(path)
    want = []
    for _, text in TEXTS:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        pieces = [ids[a : a + capacity] for a in range(0, len(ids), capacity)]
        want += [(n, len(p), zlib.crc32(np.array(p, "<u4").tobytes())) for n, p in enumerate(pieces)]
    assert sorted(zip(rows.piece, rows.length, rows.ids_crc32)) == sorted(want)
    rows = rows.sort_values(["sequence_id", "offset"])
    assert (rows.groupby("sequence_id").length.cumsum() - rows.length == rows.offset).all()
    assert (rows.offset + rows.length).max() <= capacity
    assert rows.sequence_id.nunique() <= rows.length.sum() / capacity * 1.1 + 1


def test_matrices_give_the_texts_back(docs):
    path, capacity = tokenizer_file("byte_bpe_50k.json"), 128
    rows = packed_ids.packed_matrices(docs.where("doc_id <> 4"), path, 50_256, capacity).collect()
    pieces: dict[int, dict[int, list[int]]] = {}
    for r in rows:
        assert len(r.input_ids) == capacity and r.position_resets == r.cumulative_lengths[:-1]
        for a, b, doc, piece in zip(r.cumulative_lengths, r.cumulative_lengths[1:], r.doc_ids, r.pieces):
            pieces.setdefault(doc, {})[piece] = r.input_ids[a:b]
    tokenizer = tokens.load(path)
    for doc_id, text in TEXTS:
        if doc_id not in (None, 4):
            ids = sum((pieces[doc_id][k] for k in sorted(pieces[doc_id])), [])
            assert ids[-1] == 50_256 and tokenizer.decode(ids[:-1]) == (text or "")


def test_room_tree_finds_the_tightest_sequence():
    rng = np.random.default_rng(1)
    tree, rooms = packed_ids.RoomTree(50), []
    for size in rng.integers(0, 51, 400).tolist():
        assert tree.best(size) == min((r for r in rooms if r >= size), default=None)
        tree.add(size, 1)
        rooms.append(size)


def test_language_of_held_out_text(spark):
    # made-up languages: words over different letters
    rng = np.random.default_rng(2)
    letters = {"aa": "abcde", "bb": "fghij", "cc": "klmño"}
    rows = [
        (i, " ".join("".join(rng.choice(list(letters[k]), 5)) for _ in range(60)), k)
        for i, k in enumerate(list(letters) * 80)
    ] + [(900, None, "aa"), (901, "123 ...", None), (None, "abc abe", None)]
    got = language.identify(spark.createDataFrame(rows, "doc_id long, text string, lang string")).collect()
    truth = {i: k for i, _, k in rows}
    held = [r for r in got if r.held_out and r.doc_id < 900]
    assert held and sum(r.lang_pred == truth[r.doc_id] for r in held) >= 0.95 * len(held)
    assert {(r.lang_pred, r.score) for r in got if r.doc_id in (900, 901)} == {("und", 0.0)}
    assert all(0 <= r.score <= 1 for r in got)


def test_texts_in_several_languages_stay(spark):
    # made-up languages: words over different letters
    rng = np.random.default_rng(3)

    def prose(letters, n):
        return " ".join("".join(rng.choice(list(letters), 5)) for _ in range(n))

    letters = {"aa": "abcde", "bb": "fghij", "cc": "klmno"}
    rows = [(i, prose(letters[k], 60), k) for i, k in enumerate(list(letters) * 80)]
    rows += [(900, " ".join(prose(part, 400) for part in letters.values()), None), (901, "123 ...", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert {r.doc_id for r in language.in_known_language(docs).where("doc_id >= 900").collect()} == {900}
    unlabelled = docs.withColumn("lang", F.lit(None).cast("string"))
    assert language.in_known_language(unlabelled).count() == len(rows) - 1


def test_edited_passages_are_found_and_others_left(spark, benchmark):
    passage = _text(77, 30)
    edited = passage[:40] + "Z" + passage[42:90] + "qq" + passage[90:]
    rows = [(1, "before " + passage + " after"), (2, _text(5, 50) + " " + edited), (3, _text(6, 200)), (4, passage[:60]), (5, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {(r.doc_id, r.item_id): r.edits for r in decontaminate.find_leaks(docs, benchmark).collect()}
    assert found.keys() == {(1, 5), (2, 5)} and found[1, 5] == 0 < found[2, 5] <= 5
    assert {r.doc_id for r in decontaminate.without_leaks(docs, benchmark).collect()} == {3, 4, 5}


def test_short_items_are_found_inside_texts_as_whole_words(spark):
    items = spark.createDataFrame([(1, "Who wrote Emma?"), (2, "art 5"), (3, "谁写了红楼梦")], "item_id long, text string")
    rows = [(1, "He asked: who  wrote\nEmma? Nobody knew."), (2, "part 5, art 51"), (3, "see art 5."), (4, "请问谁写了红楼梦呢"), (5, "Art 5")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {(r.doc_id, r.item_id, r.edits, r.passage_end) for r in decontaminate.find_leaks(docs, items).collect()}
    assert found == {(1, 1, 0, 25), (3, 2, 0, 9), (4, 3, 0, 8), (5, 2, 0, 5)}
    assert [r.doc_id for r in decontaminate.without_leaks(docs, items).collect()] == [2]


def test_shards_are_even_and_rebalancing_moves_little(spark, tmp_path):
    # a third of all rows are copies of one text
    rows = [(i, "copy" * 20 if i % 3 == 0 else _text(i, 20)) for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    folder = str(tmp_path / "map")
    first = sharding.assign(docs, 5, folder).toPandas()
    for _, shard in first.groupby("shard"):
        assert sorted(shard.slot) == list(range(len(shard)))
        assert abs(shard["size"].sum() * 5 / first["size"].sum() - 1) < 0.02
    placed = {f"u{i}": i % 3 for i in range(300)}
    moved = sharding.balance([(u, 10) for u in placed], 4, placed)
    assert sum(moved[u] != s for u, s in placed.items()) == 75 and set(moved.values()) == {0, 1, 2, 3}


def test_copies_stay_together_beside_a_text_larger_than_a_shard(spark, tmp_path):
    large = "copy" * 20
    slot = F.pmod(F.xxhash64("text"), F.lit(sharding.SLOTS))
    texts = spark.range(60_000).select(F.concat(F.lit("text "), "id").alias("text")).unionByName(spark.createDataFrame([(large,)], "text string"))
    same = texts.where(slot == texts.where(F.col("text") == large).select(slot).first()[0]).collect()
    assert len(same) > 2
    rows = [r.text for r in same for _ in range(20)] + [large] * 1000 + [_text(i, 20) for i in range(1000)]
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    got = sharding.assign(docs, 5, str(tmp_path / "map")).toPandas()
    shards = got.assign(text=got.doc_id.map(dict(enumerate(rows)))).groupby("text").shard.nunique()
    assert shards[large] > 1 and set(shards.drop(large)) == {1}


def test_token_counts_and_chunked_encoding_equal_the_library(docs):
    path = tokenizer_file("byte_bpe_50k.json")
    tokenizer = tokens.load(path)
    count = {t: len(tokenizer.encode(t or "", add_special_tokens=False).ids) for _, t in TEXTS}
    got = [(r.doc_id, r.n_bytes, r.n_tokens) for r in token_counts.count_tokens(docs, path).collect()]
    assert sorted(got, key=_key) == sorted([(i, len((t or "").encode()), count[t]) for i, t in TEXTS], key=_key)
    for text in (_text(9, 900), "y" * 3000 + " a b " + "\n\n" * 300 + "zz " * 90, "日本語。テスト" * 200 + " ab cd" * 20, ""):
        runs = token_counts.encode_in_chunks(tokenizer, text, size=300, overlap=8)
        assert np.concatenate(list(runs)).tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_license_phrases_and_templates(docs):
    rows = {r.doc_id: r for r in licenses.find_licenses(docs).where("doc_id IN (7, 9, 12)").collect()}
    found = rows[12]
    assert (found.n_words, found.n_base, found.first_word, found.last_word) == (17, 3, 3, 15)
    assert (found.base_labels, found.labels, found.score) == ("apache,cc-by,mit", "apache,apache-2.0,cc-by,mit", 1.0)
    assert (rows[7].n_words, rows[7].n_base, rows[7].first_word, rows[7].labels, rows[7].score) == (0, 0, None, "", 0.0)


def test_notices_wrapped_over_lines_get_their_label(spark):
    notices = {
        "bsd": "Redistribution and use in source and binary forms, with or without\nmodification, are permitted provided that"
        " the following conditions\nare met:",
        "isc": "Permission to use, copy, modify, and/or distribute this software for any\r\npurpose with or without fee is"
        " hereby granted, provided that the above",
        "mpl-2.0": " * This Source Code Form is subject to the terms of the Mozilla Public\n * License, v. 2.0. If a copy",
        "gpl": "you can redistribute it and/or modify\nit under the terms of the GNU General Public License as published by",
    }
    rows = [(name, "some words before\n" * 50 + notice) for name, notice in notices.items()]
    # the words of a notice, but scattered over a long list
    rows += [("", "\n".join(word + " filler" * 20 for word in dict(licenses.TEMPLATES)["unlicense"].split()))]
    found = licenses.find_licenses(spark.createDataFrame(rows, "doc_id string, text string")).collect()
    assert {r.doc_id: r.labels for r in found} == {name: name for name, _ in rows}


def test_stages_keep_the_columns(spark, docs, benchmark, tmp_path):
    benchmark.write.parquet(str(tmp_path / "benchmark.parquet"))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, str(tmp_path)).columns == docs.columns, name
