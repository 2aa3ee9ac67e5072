"""Triage replies, review flags and decisions against plain-Python rules."""

from __future__ import annotations

import json
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from pressroom.config import REPLY_FIELDS
from tests import pyref
from tests.conftest import duckdb_over


def _tables(base):
    con = duckdb_over(base)
    raw = [dict(zip([d[0] for d in con.description], r)) for r in
           con.execute("SELECT * FROM raw_news").fetchall()]
    replies = [dict(zip([d[0] for d in con.description], r)) for r in
               con.execute("SELECT * FROM llm_responses").fetchall()]
    terms = con.execute("SELECT term, list FROM sieve_terms").fetchall()
    return raw, replies, terms


def _validate(raw, replies):
    used = pyref.latest(replies)
    out = {}
    for r in raw:
        if r["status"] != "triagem_llm" or (r["news_id"], "triagem") not in used:
            continue
        ok, v = pyref.parse_reply(used[(r["news_id"], "triagem")]["response"], REPLY_FIELDS["triagem"])
        rel, cat = v.get("relevante"), v.get("categoria")
        segue = ok and rel is True and cat in pyref.CATEGORIES
        reason = None if segue else ("unusable" if not ok else ("not_relevant" if rel is not True else "bad_category"))
        out[r["news_id"]] = (ok, rel, cat, v.get("justificativa"), segue, reason)
    return out


def _score(core, mat):
    ok = all(isinstance(x, int) and not isinstance(x, bool) and 0 <= x <= 100 for x in (core, mat))
    if not ok:
        return Decimal("50.00")
    return (Decimal("0.6") * core + Decimal("0.4") * mat).quantize(Decimal("0.01"), ROUND_HALF_UP)


def brute_triage(raw, replies, terms):
    used = pyref.latest(replies)
    valid = _validate(raw, replies)
    distress = [t for t, kind in terms if kind == "distress"]
    out = {}
    for r in raw:
        if r["status"] != "triagem_llm":
            continue
        nid = r["news_id"]
        if nid not in valid:
            out[nid] = ("triagem_llm", None, None, Decimal("0.00"), r["qa_flags"])
            continue
        ok, rel, cat, just, segue, reason = valid[nid]
        if not segue:
            text = " ".join(x or "" for x in (r["headline_original"], r["raw_content"], r["summary_original"]))
            review = pyref.has_term(text, distress)
            head = "rejected_triagem_REVISAR: " if review else "rejected_triagem: "
            detail = just if ok and just is not None else reason
            out[nid] = ("rejected", False, None, Decimal("0.00"), head + detail)
            continue
        vr = used.get((nid, "verifica"))
        # the confirmation alone decides; a score of another type counts as missing
        vok, vv = pyref.parse_reply(vr["response"], [("relevante_confirmado", "boolean")]) if vr else (False, {})
        if vok and vv.get("relevante_confirmado") is True:
            vv = _typed(vr["response"])
            tag = vv.get("categoria_correta") if vv.get("categoria_correta") in pyref.CATEGORIES else cat
            out[nid] = ("approved", True, tag, _score(vv.get("score_core"), vv.get("score_materialidade")), "")
        else:
            out[nid] = ("rejected", True, cat, Decimal("0.00"), "rejected_verifica")
    return out


def _typed(response):
    """The fields of a verify reply that have their stated type."""
    types = {"categoria_correta": str, "score_core": int, "score_materialidade": int}
    body = response.strip().removeprefix("```json").removeprefix("```").removesuffix("```")
    values = json.loads(body)
    return {k: v for k, v in values.items() if k in types and type(v) is types[k]}


def test_reply_validation_on_made_up_replies(spark):
    from pyspark.sql import functions as F

    from pressroom.functions.replies import is_usable, parse_reply

    # made-up model replies covering each malformed shape
    replies = [
        '{"relevante": true, "categoria": "ma", "justificativa": "ok"}',
        '```json\n{"relevante": false, "categoria": null, "justificativa": "x"}\n```',
        '```{"relevante": true}```',
        '{"relevante": "true", "categoria": "ma", "justificativa": "x"}',
        '{"relevante": true, "categoria": "ma", "justi',
        "Desculpe, não consegui avaliar.",
        "",
        None,
        "[1, 2]",
        '  \n {"relevante": true, "categoria": 3} ',
    ]
    df = spark.createDataFrame([(r,) for r in replies], "response string")
    got = [r[0] for r in df.select(is_usable(parse_reply(F.col("response")), "triagem")).collect()]
    want = [pyref.parse_reply(r, REPLY_FIELDS["triagem"])[0] for r in replies]
    assert got == want == [True, True, True, False, False, False, False, False, False, False]


def test_whole_word_terms(spark):
    from pyspark.sql import functions as F

    from pressroom.functions.text import matches_any_term, term_pattern

    # made-up sieve terms and headlines
    terms = spark.createDataFrame([("Filme ",), ("recuperação  judicial",), ("museu",)], "term string")
    texts = ["Novo FILME estreia", "filmes da semana", "pede recuperacao judicial hoje",
             "Exposição no museu-escola", "museus", "estreia de exposição", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(matches_any_term(F.col("t"), term_pattern(terms))).collect()]
    want = [pyref.has_term(t or "", ["Filme ", "recuperação  judicial", "museu"]) for t in texts]
    assert got == want == [True, False, True, True, False, False, False]
