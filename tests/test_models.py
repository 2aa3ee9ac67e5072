"""Model stand-ins honour their reply contracts; category choice; request and item shaping."""

from __future__ import annotations

import datetime as dt
import email.utils
import hashlib
import json
import math

import pandas as pd
import pytest

from pressroom.config import REPLY_FIELDS
from pressroom.operators import models
from pressroom.plans import publish, sitemap
from tests import pyref
from tests.conftest import duckdb_over
from tests.test_publish import brute_page


def _reply(model, text: str) -> dict:
    return json.loads(model(pd.Series([text])).iloc[0])


def test_stand_ins_ask_for_a_link_to_brazil():
    # made-up headlines
    foreign = "TÍTULO: Grupo francês compra fabricante da Noruega por US$ 3 bilhões"
    linked = foreign + " e assume a operação no Brasil"
    assert [_reply(models.keyword_classifier, t)["relevante"] for t in (foreign, linked)] == [False, True]
    assert [_reply(models.rule_verifier, t)["relevante_confirmado"] for t in (foreign, linked)] == [False, True]
    # no party needs to be named as foreign
    assert not _reply(models.keyword_classifier, "TÍTULO: Acme adquire a Globex por US$ 2 bilhões, em Nova York")["relevante"]
    assert _reply(models.keyword_classifier, "TÍTULO: Alfa compra 65% da brasileira Beta")["categoria"] == "ma"


def test_distress_decides_the_category():
    # made-up headlines
    healthy, stressed = "TÍTULO: Alfa vende fábrica na Bahia para focar portfólio", "TÍTULO: Alfa vende fábrica na Bahia para pagar credores"
    assert _reply(models.keyword_classifier, healthy)["categoria"] == "desinvestimento"
    assert _reply(models.keyword_classifier, stressed)["categoria"] == "reestruturacao"
    assert _reply(models.rule_verifier, stressed)["categoria_correta"] == "reestruturacao"


@pytest.mark.parametrize("body", [
    "Uma frase curta. " * 200,
    "Uma frase. " + "palavra " * 400 + "fim.",
    "x" * 4000,
    "Curta. " + "y" * 4000,
])
def test_summaries_keep_their_length(body):
    summary = _reply(models.lead_summarizer, f"TÍTULO: t\nCATEGORIA: ma\n\nTEXTO: {body}")["resumo"]
    assert 1000 <= len(summary) <= 1500 and body.startswith(summary)


@pytest.mark.parametrize("job,stage", [
    (publish.adjudicate_pairs, "dedup"),
    (publish.summarize_articles, "resumo"),
])
def test_stand_in_replies_are_usable(spark, data_root, job, stage):
    rows = job(spark, str(data_root / "sf0.01")).collect()
    assert rows
    for r in rows:
        ok, values = pyref.parse_reply(r.response, REPLY_FIELDS[stage])
        assert ok and r.stage == stage
        if stage == "verifica":
            assert 0 <= values["score_core"] <= 100 and 0 <= values["score_materialidade"] <= 100
        if stage == "triagem" and values["relevante"]:
            assert values["categoria"] in pyref.CATEGORIES


def test_stand_in_embeddings(spark, data_root):
    rows = publish.embed_items(spark, str(data_root / "sf0.01")).collect()
    assert rows
    for r in rows:
        assert len(r.embedding) == 128
        norm = math.sqrt(sum(x * x for x in r.embedding))
        assert norm == pytest.approx(1.0, abs=1e-5) or norm == 0


def test_summary_requests_match_python(spark, data_root):
    base = data_root / "sf0.01"
    con = duckdb_over(base)
    pages = {}
    for url, status, page in con.execute("""
            SELECT url, http_status, html FROM (
              SELECT *, row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, html IS NULL) rn
              FROM fetched_pages) WHERE rn = 1""").fetchall():
        pages[url] = brute_page(page)[1] if status == 200 and page is not None else None
    want = {}
    for nid, head, tag, summ, url in con.execute("""
            SELECT news_id, headline_original, primary_tag, summary_original, source_url
            FROM raw_news WHERE status = 'approved' AND relevance_score >= 80""").fetchall():
        body = pages.get(url)
        text = body if body else (summ or "")
        want[nid] = f"TÍTULO: {head or ''}\nCATEGORIA: {tag or ''}\n\nTEXTO: {text[:10000]}"
    got = {r.news_id: r.request_text for r in publish.summary_requests(spark, str(base)).collect()}
    assert set(got) == set(want)
    for nid, text in want.items():
        assert " ".join(got[nid].split()) == " ".join(text.split())


def _parse_date(value):
    if value is None:
        return None
    try:
        if value.endswith("Z") and "T" in value:
            return dt.datetime.fromisoformat(value.replace("Z", "+00:00"))
        parsed = email.utils.parsedate_to_datetime(value)
        return parsed if parsed.tzinfo else None
    except (TypeError, ValueError):
        return None


def test_log_row_follows_the_log(spark, data_root):
    base = data_root / "sf0.01"
    con = duckdb_over(base)
    row = sitemap.log_sitemap_run(spark, str(base)).collect()[0]
    max_id = con.execute("SELECT max(id) FROM sitemap_log").fetchone()[0]
    change = con.execute(f"SELECT new_hash, changed FROM ({sitemap.DETECT_CHANGES_SQL})").fetchone()
    live = con.execute("SELECT count(*) FROM published_news WHERE publication_status = 'published'").fetchone()[0]
    idx = con.execute(f"SELECT count(*) FROM ({sitemap.INDEXABLE_URLS_SQL})").fetchone()[0]
    assert row.id > max_id
    assert (row.xml_hash, row.committed) == change
    assert (row.url_count, row.divergence_count) == (idx, live - idx)
    assert row.run_type == "sync_on_publish"
