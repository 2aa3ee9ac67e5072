"""Pages, summaries, rendering and the daily run against plain-Python rules."""

from __future__ import annotations

import html
import re
import unicodedata
from html.parser import HTMLParser

import pytest

from pressroom.config import REPLY_FIELDS, Settings
from pressroom.plans import publish
from pressroom.plans.context import JobContext
from tests import pyref
from tests.conftest import duckdb_over


class _Page(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.og, self.skip, self.where = None, 0, []
        self.text = {"article": [], "body": []}

    def handle_starttag(self, tag, attrs):
        a = dict(attrs)
        if tag == "meta" and self.og is None and a.get("property") == "og:image":
            self.og = a.get("content")
        if tag in ("script", "style"):
            self.skip += 1
        if tag in ("article", "body"):
            self.where.append(tag)

    def handle_endtag(self, tag):
        if tag in ("script", "style"):
            self.skip -= 1
        if tag in ("article", "body") and tag in self.where:
            self.where.remove(tag)

    def handle_data(self, data):
        if not self.skip:
            for region in set(self.where):
                self.text[region].append(data)


def brute_page(page: str):
    p = _Page()
    p.feed(page)
    region = p.text["article"] if "<article" in page.lower() else p.text["body"]
    return p.og, " ".join("".join(region).split())


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_extract_pages_matches_html_parser(spark, data_root, folder):
    base = data_root / folder
    con = duckdb_over(base)
    rows = con.execute("""
        SELECT url, http_status, html FROM (
          SELECT *, row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, html IS NULL) rn
          FROM fetched_pages) WHERE rn = 1""").fetchall()
    got = {r.url: r for r in publish.extract_pages(spark, str(base)).collect()}
    assert set(got) == {u for u, _, _ in rows}
    for url, status, page in rows:
        g = got[url]
        if status != 200 or page is None:
            assert (g.og_image, g.body_text) == (None, None)
            continue
        og, body = brute_page(page)
        assert g.og_image == og
        assert " ".join(g.body_text.split()) == body


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_parse_summaries_matches_python(spark, data_root, folder):
    base = data_root / folder
    con = duckdb_over(base)
    replies = [dict(zip([d[0] for d in con.description], r))
               for r in con.execute("SELECT * FROM llm_responses").fetchall()]
    want = {}
    for (nid, stage), r in pyref.latest(replies).items():
        if stage != "resumo":
            continue
        ok, v = pyref.parse_reply(r["response"], REPLY_FIELDS["resumo"])
        ok = ok and isinstance(v.get("resumo"), str) and v["resumo"] != ""
        if not ok:
            want[nid] = (False, None, None, None)
            continue
        m = re.match(r"(?s)^(.*?[.!?])(?=\s|$)", v["resumo"])
        cat = v.get("categoria") if v.get("categoria") in pyref.CATEGORIES else None
        want[nid] = (True, v["resumo"], m.group(1) if m else v["resumo"], cat)
    got = {r.news_id: (r.usable, r.summary_full, r.summary_short, r.category)
           for r in publish.parse_summaries(spark, str(base)).collect()}
    assert got == want


def _slug(headline: str, news_id: str) -> str:
    folded = unicodedata.normalize("NFD", " ".join(headline.split()).lower())
    plain = "".join(c for c in folded if not unicodedata.combining(c))
    return re.sub(r"[^a-z0-9]+", "-", plain).strip("-")[:80] + "-" + news_id[:8]


def test_render_articles_slugs_and_paths(spark, data_root):
    base = str(data_root / "odd")
    con = duckdb_over(data_root / "odd")
    heads = dict(con.execute("SELECT news_id, headline_original FROM raw_news").fetchall())
    for r in publish.render_articles(spark, base).collect():
        assert r.slug == _slug(heads[r.news_id] or "", r.news_id)
        assert r.file_path.endswith("/" + r.slug + ".md")
        assert r.content.startswith("---\ntitle: ")


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_daily_run_invariants(spark, data_root, folder):
    ctx = JobContext(spark, str(data_root / folder))
    before_log = ctx.tables.sitemap_log.count()
    raw_before = {r.news_id: r for r in ctx.tables.raw_news.collect()}
    winners = publish.run_publish(ctx).collect()
    assert len(winners) <= 3
    assert all(w.relevance_score >= 80 for w in winners)
    assert sorted(w.rank for w in winners) == list(range(1, len(winners) + 1))
    raw_after = {r.news_id: r for r in ctx.tables.raw_news.collect()}
    assert set(raw_after) == set(raw_before)
    assert not [r for r in raw_after.values() if r.status == "approved"]
    for nid, r in raw_before.items():
        if r.status == "approved":
            won = any(w.news_id == nid for w in winners)
            assert raw_after[nid].status == ("published" if won else "rejected")
            if not won:
                assert raw_after[nid].qa_flags == "rejected_nao_top3"
    published = {r.news_id: r for r in ctx.tables.published_news.collect()}
    for w in winners:
        assert published[w.news_id].publication_status == "published"
    urls = {r.news_id for r in ctx.tables.sitemap_urls.collect()}
    assert all(w.news_id in urls for w in winners)
    assert ctx.tables.sitemap_log.count() == before_log + 1


def test_upsert_is_idempotent(spark, data_root):
    from pressroom.operators import publish as ops

    ctx = JobContext(spark, str(data_root / "sf0.01"))
    winners = publish.choose_edition(ctx)
    rows = publish._winner_rows(ctx, winners)
    once = ops.upsert_published(ctx.tables.published_news, rows, ctx.settings)
    twice = ops.upsert_published(once, rows, ctx.settings)
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))


def test_nothing_clears_the_gate(spark, data_root):
    ctx = JobContext(spark, str(data_root / "sf0.01"), Settings(min_score=101))
    assert publish.choose_edition(ctx).count() == 0
    closing = publish.close_pool(ctx, publish.choose_edition(ctx))
    assert {r.status for r in closing.collect()} == {"rejected"}


def test_html_entities_in_og_image(spark):
    from pyspark.sql import functions as F

    from pressroom.sources.pages import og_image

    # made-up page heads with attributes in either order and quote style
    pages = [
        '<meta property="og:image" content="https://x/a.jpg?w=1&amp;h=2">',
        "<meta content='/og/b.jpg' property='og:image' />",
        '<meta name="x" content="no"><meta property="og:title" content="t">',
    ]
    df = spark.createDataFrame([(p,) for p in pages], "h string")
    got = [r[0] for r in df.select(og_image(F.col("h"))).collect()]
    assert got == ["https://x/a.jpg?w=1&h=2", "/og/b.jpg", None]
    assert html.unescape("&amp;") == "&"


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_daily_winners_match_brute_force(spark, data_root, folder):
    from tests.test_dedup import _pool_rows, brute_greedy

    base = data_root / folder
    con = duckdb_over(base)
    rows = _pool_rows(con)
    kept = {nid for nid, (k, _) in brute_greedy(rows, Settings()).items() if k}
    dup = dict(con.execute(f"SELECT news_id, is_dup FROM ({publish.RESOLVE_DUPLICATES_SQL})").fetchall())
    info = con.execute("""
        SELECT r.news_id, r.relevance_score, coalesce(t.tier, 0.4), r.created_at
        FROM raw_news r LEFT JOIN source_tiers t USING (source_name) WHERE r.status = 'approved'""").fetchall()
    eligible = [i for i in info if i[0] in kept and not dup[i[0]] and i[1] >= 80]
    eligible.sort(key=lambda i: (-i[1], -i[2], i[3], i[0]))
    want = [(i[0], n + 1) for n, i in enumerate(eligible[:3])]
    got = sorted((r.news_id, r.rank) for r in publish.choose_edition(JobContext(spark, str(base))).collect())
    assert got == sorted(want)


def test_key_clashes_name_the_smallest_other_id(spark):
    from pressroom.operators.publish import key_clashes

    # made-up incoming and published article rows
    incoming = spark.createDataFrame(
        [("n1", "slug-a", "https://x/1"), ("n2", "slug-b", "https://x/2"), ("n3", None, None),
         ("p9", "slug-z", "https://x/9")],
        "news_id string, slug string, source_url string",
    )
    published = spark.createDataFrame(
        [("p2", "slug-a", "https://x/2"), ("p1", "slug-a", None), ("p9", "slug-z", "https://x/9"),
         ("p5", None, None)],
        "news_id string, slug string, source_url string",
    )
    got = sorted(tuple(r) for r in key_clashes(incoming, published).collect())
    assert got == [("n1", "slug", "p1"), ("n2", "source_url", "p2")]


def test_published_rows_take_page_image_vector_and_category(spark, data_root):
    base = data_root / "sf0.01"
    con = duckdb_over(base)
    ctx = JobContext(spark, str(base))
    winners = publish.choose_edition(ctx)
    rows = {r.news_id: r for r in publish.build_published_rows(spark, str(base)).collect()}
    assert set(rows) == {w.news_id for w in winners.collect()}
    for nid, r in rows.items():
        url, image, tag = con.execute(
            "SELECT source_url, image_url, primary_tag FROM raw_news WHERE news_id = ?", [nid]).fetchone()
        page = con.execute("""
            SELECT http_status, html FROM fetched_pages WHERE url = ?
            ORDER BY fetched_at DESC, html IS NULL LIMIT 1""", [url]).fetchone()
        og = brute_page(page[1])[0] if page and page[0] == 200 and page[1] else None
        assert r.image_url == (og if og is not None else image)
        vec = con.execute(f"SELECT embedding FROM ({publish.ITEM_VECTORS_SQL}) WHERE news_id = ?", [nid]).fetchone()
        assert (list(r.embedding) if r.embedding is not None else None) == (
            [float(x) for x in vec[0]] if vec and vec[0] is not None else None)
        assert r.category in pyref.CATEGORIES or r.category == tag
        assert (r.publication_status, r.published_at.isoformat()) == ("published", "2026-03-04T10:00:00")


def test_reupsert_of_an_expired_row_keeps_its_stamps(spark):
    import datetime as dt

    from pressroom.operators.publish import PUBLISHED_PAYLOAD, upsert_published
    from pressroom.sources.tables import SCHEMAS

    s = Settings()
    created = dt.datetime(2026, 1, 1, 10, 0)
    expired = dt.datetime(2026, 2, 1, 10, 0)
    cols = [f.name for f in SCHEMAS["published_news"].fields]
    base = {c: None for c in cols}
    # made-up published rows: one expired article and one other
    old = dict(base, news_id="a", headline_final="old", publication_status="expired",
               published_at=created, expired_at=expired, created_at=created, updated_at=expired)
    other = dict(base, news_id="b", headline_final="b", publication_status="published",
                 published_at=created, created_at=created, updated_at=created)
    published = spark.createDataFrame([tuple(r[c] for c in cols) for r in (old, other)],
                                      SCHEMAS["published_news"])
    incoming_row = dict(base, news_id="a", headline_final="new", publication_status="published",
                        published_at=dt.datetime(2026, 3, 4, 10, 0))
    incoming = spark.createDataFrame([tuple(incoming_row[c] for c in ["news_id", *PUBLISHED_PAYLOAD])],
                                     "news_id string, " + ", ".join(
                                         f"{c} {dict((f.name, f.dataType.simpleString()) for f in SCHEMAS['published_news'].fields)[c]}"
                                         for c in PUBLISHED_PAYLOAD))
    got = {r.news_id: r for r in upsert_published(published, incoming, s).collect()}
    assert got["a"].created_at == created and got["a"].expired_at == expired
    assert got["a"].headline_final == "new" and got["a"].publication_status == "published"
    assert got["a"].updated_at == dt.datetime(2026, 3, 4, 10, 0)
    assert got["b"].updated_at == created
