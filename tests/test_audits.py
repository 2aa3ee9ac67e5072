"""The audit of blocked terms against plain rules, and submitting the sitemap."""

from __future__ import annotations

import re
from datetime import timedelta

import pytest

from pressroom.operators import pairs
from pressroom.plans import sitemap as sitemap_plan
from pressroom.plans.context import JobContext
from tests import pyref


def _plain_audit(raw, terms):
    blocked = {pyref.fold(t.term) for t in terms if t.list == "blocked"} - {""}
    out = {t: [0, 0, 0] for t in blocked}
    passed = [r for r in raw if r.status in ("approved", "published")]
    for r in raw:
        if not (r.qa_flags or "").startswith("rejected_keyword"):
            continue
        text = pyref.fold(f"{r.headline_original or ''} {r.summary_original or ''}")
        hit = [t for t in blocked if re.search(rf"(?<![^\W_]){re.escape(t)}(?![^\W_])", text)]
        for t in hit:
            out[t][0] += 1
        if len(hit) == 1:
            out[hit[0]][1] += 1
            out[hit[0]][2] += any(
                abs(p.created_at - r.created_at) <= timedelta(days=5)
                and pyref.trigram_sim(p.headline_original, r.headline_original) >= 0.55
                for p in passed
            )
    return {(t, *n) for t, n in out.items()}


def test_submission_is_logged_once(spark, data_root):
    ctx = JobContext(spark, str(data_root / "sf0.01"))
    t = ctx.tables
    log = t.sitemap_log.where("gsc_submitted_at IS NULL")
    t.replace("sitemap_log", log)
    live = {r.news_id for r in sitemap_plan.sitemap.indexable_urls(t.sitemap_urls, ctx.settings).collect()}
    row = sitemap_plan.submit(ctx).collect()
    assert [(r.run_type, r.committed, r.urls_stamped) for r in row] == [("gsc_submit", False, len(live))]
    assert row[0].id > max(r.id for r in log.collect())
    logged = [r for r in t.sitemap_log.collect() if r.id == row[0].id][0]
    assert (logged.url_count, logged.xml_hash, logged.robots_hash, logged.divergence_count) == (None,) * 4
    stamped = {r.news_id for r in t.sitemap_urls.collect() if r.search_console_submitted_at == row[0].ran_at}
    assert stamped == live
    assert sitemap_plan.submit(ctx).count() == 0
