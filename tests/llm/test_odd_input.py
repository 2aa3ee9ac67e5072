"""Odd rows that operators must take, and license notices. All texts are made up for the test."""

from __future__ import annotations

import re

import pytest

from pressroom.llm import decontaminate, licenses, shingle_join, vector_search

WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def test_empty_vectors_have_products_of_zero(spark):
    rows = spark.createDataFrame([(0, []), (1, []), (2, []), (3, None)], "vec_id long, embedding array<float>")
    found = vector_search.nearest(rows, rows.vec_id == 0, k=5).collect()
    assert [tuple(r) for r in found] == [(0, 1, 1, 0), (0, 2, 2, 0)]


def test_near_copies_of_documents_with_any_column_names(spark):
    text = " ".join(f"w{i}" for i in range(60))
    names = ["copies", "key", "document", "id", "_copies", "_text_key", "root", "k"]
    rows = [(i, t, *[i] * len(names)) for i, t in [(2, text), (1, text + " more"), (1, text + " more"), (3, "other words"), (4, None)]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, " + ", ".join(f"{n} int" for n in names))
    kept = shingle_join.without_near_copies(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [1, 3, 4]


@pytest.mark.parametrize("kind", ["long", "short", "string", "date"])
def test_leaks_of_items_with_any_key(spark, kind):
    item = "a question about rivers and the towns on their banks"
    key = "date_add(DATE'2020-01-01', n)" if kind == "date" else f"CAST(n AS {kind})"
    benchmark = spark.createDataFrame([(1, item), (2, "short words")], "n int, text string").selectExpr(f"{key} AS item_id", "text")
    docs = spark.createDataFrame([(7, f"so {item.replace('rivers', 'river')} it is"), (8, "shirt words")], "doc_id long, text string")
    first = benchmark.where("text like 'a%'").first().item_id
    assert [(r.doc_id, r.item_id, r.edits) for r in decontaminate.find_leaks(docs, benchmark).collect()] == [(7, first, 1)]
    assert {r.doc_id for r in decontaminate.find_leaks(docs, benchmark, shortest_edited=8).collect()} == {7}


def _plain_labels(text: str) -> set[str]:
    """Labels of all templates, by looking at the words around every word."""
    out = set()
    sets = [(label, set(t.split())) for label, t in licenses.TEMPLATES]
    known = set().union(*(t for _, t in sets))
    for block in re.split(licenses._BLOCK_END, text):
        words = [w.translate(str.maketrans(licenses._UPPER, licenses._LOWER)) for w in WORD.findall(block)]
        for i in range(len(words)):
            near = set(words[max(0, i - 64) : i + 65]) & known
            for label, template in sets:
                alike = [t for _, t in sets if t != template and len(t & template) >= 0.8 * len(template)]
                own = set().union(*(template - t for t in alike)) or template
                fits = len(near & template) >= 0.8 * len(template) and near & own and not near & (set().union(*alike) - template)
                if words[i] in template and fits:
                    out.add(label)
    return out


def test_notices_get_the_label_of_the_most_specific_template(spark):
    def notice(kind: str) -> str:
        return f"You can redistribute it and/or modify it under the terms of the GNU {kind}General Public License."

    filler = "some other words in between that say nothing "
    scattered = (filler * 3).join("licensed under the apache license version 2 0".split())
    texts = {
        notice(""): {"gpl"},
        notice("Lesser "): {"lgpl"},
        notice("Affero\n"): {"agpl"},
        "# SPDX-License-Identifier: EPL-2.0": {"epl-2.0"},
        "The author has waived all copyright and related or neighboring rights to this work under CC0": {"cc0"},
        "Made available under the terms of the\nEclipse Public License 2.0": {"epl-2.0"},
        scattered: set(),
        filler * 40 + scattered + filler * 40: set(),
        filler * 40 + "licensed under the Apache License version 2.0 " + filler * 40: {"apache-2.0"},
        "no notice": set(),
        "": set(),
    }
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: set(filter(None, r.labels.split(","))) - set(filter(None, r.base_labels.split(","))) for r in licenses.find_licenses(docs).collect()}
    base = {i: {label for phrase, label in licenses.PHRASES.items() if phrase in t.lower()} for i, t in enumerate(texts)}
    assert found == {i: want - base[i] for i, want in enumerate(texts.values())}
    for text, want in texts.items():
        assert want <= _plain_labels(text)
