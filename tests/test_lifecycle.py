"""Expiry, archive and sitemap: boundaries, idempotence and convergence."""

from __future__ import annotations

import datetime as dt
import hashlib
import re

from pyspark.sql import functions as F

from pressroom.config import Settings
from pressroom.operators import lifecycle, sitemap
from pressroom.plans import lifecycle as lifecycle_plan
from pressroom.plans import sitemap as sitemap_plan
from pressroom.plans.context import JobContext

AS_OF = dt.datetime(2026, 3, 4, 10, 0, tzinfo=dt.timezone.utc)


def test_expiry_boundary_is_inclusive(spark):
    s = Settings()
    edge = AS_OF - dt.timedelta(days=30)
    # made-up published rows at the 30-day boundary and one microsecond after it
    df = spark.createDataFrame(
        [("a", "published", edge, "c/a.md", "a"), ("b", "published", edge + dt.timedelta(microseconds=1), "c/b.md", "b"),
         ("c", "expired", edge - dt.timedelta(days=1), "c/c.md", "c")],
        "news_id string, publication_status string, published_at timestamp, file_path string, slug string",
    )
    assert [r.news_id for r in lifecycle.expire_articles(df, s).collect()] == ["a"]


def test_sitemap_row_expiring_now_is_not_indexable(spark):
    s = Settings()
    # made-up sitemap rows expiring exactly now and one second later
    urls = spark.createDataFrame(
        [("a", "u/a", "published", True, AS_OF, AS_OF), ("b", "u/b", "published", True,
                                                       AS_OF + dt.timedelta(seconds=1), AS_OF)],
        "news_id string, url string, status string, is_indexable boolean, expires_at timestamp, lastmod timestamp",
    )
    assert [r.news_id for r in sitemap.indexable_urls(urls, s).collect()] == ["b"]
    published = spark.createDataFrame([], "news_id string, publication_status string")
    assert [(r.news_id, r.reason) for r in sitemap.reconcile(urls, published, s).collect()] == [("a", "lifetime")]


def test_same_urls_in_another_order_hash_the_same(spark):
    s = Settings()
    rows = [(f"n{i}", f"https://portal.example/noticias/ma/x-{i}&y", "published", True,
             AS_OF + dt.timedelta(days=1), AS_OF) for i in range(20)]
    schema = ("news_id string, url string, status string, is_indexable boolean, expires_at timestamp, "
              "lastmod timestamp")
    a = spark.createDataFrame(rows, schema)
    b = spark.createDataFrame(list(reversed(rows)), schema).repartition(5)
    ha = [tuple(r) for r in sitemap.build_sitemap(a, s).collect()]
    hb = [tuple(r) for r in sitemap.build_sitemap(b, s).collect()]
    assert ha == hb
    assert "&amp;y" in ha[0][2]
    small = Settings(sitemap_shard_size=7)
    shards = sitemap.build_sitemap(a, small).collect()
    assert max(r.url_count for r in shards) <= 7 and sum(r.url_count for r in shards) == 20
    assert sorted(re.findall("<loc>[^<]*", "".join(r.xml for r in shards))) == re.findall("<loc>[^<]*", ha[0][2])


def test_a_new_url_changes_one_shard(spark):
    small = Settings(sitemap_shard_size=7)
    rows = [(f"n{i}", f"https://portal.example/noticias/ma/y-{i}", "published", True,
             AS_OF + dt.timedelta(days=1), AS_OF) for i in range(41)]
    schema = ("news_id string, url string, status string, is_indexable boolean, expires_at timestamp, "
              "lastmod timestamp")
    before, after = ({r.shard: r.xml_hash for r in sitemap.build_sitemap(spark.createDataFrame(part, schema), small).collect()}
                     for part in (rows[:40], rows))
    # the shard that takes the URL changes, or it splits and is gone
    assert len(before.items() - after.items()) == 1


def test_the_hash_of_the_whole_sitemap_needs_no_document(spark, monkeypatch):
    monkeypatch.setattr(sitemap, "PIECE_URLS", 3)
    rows = [(f"n{i}", f"https://portal.example/é-{i % 45}", "published", True,
             AS_OF + dt.timedelta(days=1), AS_OF - dt.timedelta(hours=i)) for i in range(50)]
    schema = ("news_id string, url string, status string, is_indexable boolean, expires_at timestamp, "
              "lastmod timestamp")
    for urls in (spark.createDataFrame(rows, schema).repartition(6), spark.createDataFrame([], schema)):
        whole = [r.xml_hash for r in sitemap.build_sitemap(urls, Settings()).collect()]
        empty = hashlib.sha256((sitemap.XML_HEAD + sitemap.XML_TAIL).encode()).hexdigest()
        assert sitemap.sitemap_hash(urls, Settings()).first().new_hash == (whole or [empty])[0]


def test_expire_run_then_reconcile_converges(spark, data_root):
    ctx = JobContext(spark, str(data_root / "sf0.01"))
    due = {r.news_id for r in ctx.tables.published_news.where(
        (F.col("publication_status") == "published")
        & (F.col("published_at") <= F.lit(AS_OF - dt.timedelta(days=30)))).collect()}
    expiring = lifecycle_plan.expire_articles(spark, str(data_root / "sf0.01"))
    assert {r.news_id for r in expiring.collect()} == due

    # run the same steps on one context to check the tables they leave behind
    t, s = ctx.tables, ctx.settings
    ctx.commit("expired_news", lifecycle.upsert_archive(t.expired_news, lifecycle.archive_rows(t.published_news, s)))
    ctx.commit("published_news", lifecycle.expire_published(t.published_news, s))
    assert lifecycle.expire_articles(ctx.tables.published_news, s).count() == 0
    archived = {r.news_id for r in ctx.tables.expired_news.collect()}
    assert due <= archived
    again = lifecycle.upsert_archive(ctx.tables.expired_news, lifecycle.archive_rows(ctx.tables.published_news, s))
    assert again.count() == ctx.tables.expired_news.count()

    retired = sitemap.reconcile(t.sitemap_urls, ctx.tables.published_news, s)
    ctx.commit("sitemap_urls", lifecycle.patch_by_id(t.sitemap_urls, retired.drop("reason")))
    assert sitemap.reconcile(ctx.tables.sitemap_urls, ctx.tables.published_news, s).count() == 0


def test_sync_on_publish_then_nothing_new(spark, data_root):
    ctx = JobContext(spark, str(data_root / "odd"))
    added = sitemap_plan.sync_on_publish(ctx, ctx.tables.published_news)
    n_added = added.count()
    again = sitemap.new_sitemap_rows(ctx.tables.published_news, ctx.tables.sitemap_urls, ctx.settings)
    assert again.count() == 0
    assert ctx.tables.sitemap_log.count() >= 1
    assert n_added >= 0


def test_a_submission_is_recorded_once(spark, data_root):
    ctx = JobContext(spark, str(data_root / "sf0.01"))
    t = ctx.tables
    sitemap_plan.sync_on_publish(ctx, t.published_news)
    assert sitemap.needs_submission(t.sitemap_log).first().needs
    before = {r.news_id: r.search_console_submitted_at for r in t.sitemap_urls.collect()}
    live = {r.news_id for r in sitemap.indexable_urls(t.sitemap_urls, ctx.settings).collect()}

    row = sitemap_plan.submit(ctx).collect()[0]
    assert row.run_type == "gsc_submit" and row.urls_stamped == len(live)
    assert not sitemap.needs_submission(t.sitemap_log).first().needs
    after = {r.news_id: r.search_console_submitted_at for r in t.sitemap_urls.collect()}
    assert after.keys() == before.keys()
    assert {i for i in after if after[i] != before[i]} == live
    assert sitemap_plan.submit(ctx).count() == 0


def test_empty_tables_give_one_status_row(spark):
    s = Settings()
    log = spark.createDataFrame([], "id bigint, run_type string, ran_at timestamp, url_count int, "
                                "xml_hash string, robots_hash string, committed boolean, gsc_submitted_at timestamp")
    urls = spark.createDataFrame([], "news_id string, url string, status string, is_indexable boolean, "
                                 "expires_at timestamp, lastmod timestamp")
    published = spark.createDataFrame([], "news_id string, publication_status string")
    rows = sitemap.sitemap_status(log, urls, published, s).collect()
    assert len(rows) == 1
    assert tuple(rows[0]) == (None, None, None, None, 0, 0, 0)


def test_score_summary_of_made_up_rows(spark):
    from decimal import Decimal

    from pressroom.operators.diagnostics import score_summary

    rows = [("approved", Decimal("80.00")), ("approved", Decimal("91.50")), ("approved", None), ("rejected", Decimal("99.00"))]
    got = score_summary(spark.createDataFrame(rows, "status string, relevance_score decimal(5,2)")).first()
    assert tuple(got) == (3, Decimal("85.8"), Decimal("91.50"), Decimal("80.00"))
