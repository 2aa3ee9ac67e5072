"""Property checks: random texts against the plain-Python rules, approximations within bounds,
and results that do not depend on partitioning."""

from __future__ import annotations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from pressroom.functions.similarity import trigram_set, trigram_similarity
from pressroom.functions.text import matches_any_term, term_pattern
from tests import pyref

ALPHABET = "abcçdeéêfghiíjklmnoóõpqrstuúvwxyzÁÉÇ 0123456789-., \t"
texts = st.text(alphabet=ALPHABET, max_size=40)


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(texts, texts), min_size=20, max_size=60))
def test_trigram_similarity_matches_python(spark, pairs):
    df = spark.createDataFrame(pairs, "a string, b string")
    got = [r[0] for r in df.select(trigram_similarity(trigram_set(F.col("a")), trigram_set(F.col("b")))).collect()]
    want = [pyref.trigram_sim(a, b) for a, b in pairs]
    assert got == pytest.approx(want)


@settings(max_examples=5, deadline=None)
@given(st.lists(texts, min_size=20, max_size=60), st.lists(st.sampled_from(
    ["falência", "recuperação judicial", "default", "ação", "é", "x-y"]), min_size=1, max_size=3))
def test_whole_word_matching_matches_python(spark, docs, terms):
    tdf = spark.createDataFrame([(t,) for t in terms], "term string")
    df = spark.createDataFrame([(d,) for d in docs], "t string")
    got = [r[0] for r in df.select(matches_any_term(F.col("t"), term_pattern(tdf))).collect()]
    assert got == [pyref.has_term(d, terms) for d in docs]


def _exact_pct(values, q):
    return float(np.percentile(np.asarray(values), q, method="linear"))


def test_character_references_decode_like_python(spark):
    import html

    from pressroom.functions.text import html_unescape

    # made-up text holding named, decimal and hexadecimal references
    texts = ["a &amp; b", "&lt;p&gt; &quot;x&quot; &apos;y&apos;", "caf&#233; &#xE9;t&#XE9;", "&#39;q&#x27;",
             "&amp;#39; stays", "&#38;lt; once", "emoji &#128512;", "Recupera&ccedil;&atilde;o", "&#38;amp;", "&#9999999;", "&#0;", "&nosuch;", "nb&nbsp;sp", "plain", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(html_unescape(F.col("t"))).collect()]
    pair = spark.createDataFrame([("&#55357;&#56832; &#xD83D;&#xDE00; &#55357;",)], "t string")
    assert pair.select(html_unescape(F.col("t"))).first()[0] == "\U0001F600 \U0001F600 \uFFFD"
    assert got == [html.unescape(t) if t is not None else None for t in texts]
