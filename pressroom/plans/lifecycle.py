"""Expiry jobs: mark, archive and deindex articles past their lifetime; clear old vectors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pressroom.operators import lifecycle
from pressroom.plans.context import JobContext


def expire_articles(spark: SparkSession, base_dir: str) -> DataFrame:
    """The expiry run. Returns the expiring articles with the files to delete, and
    writes the changed rows of published_news, expired_news and sitemap_urls."""
    return expire(JobContext(spark, base_dir))


def expire(ctx: JobContext) -> DataFrame:
    """The expiry run on a job context; the context then holds the new table states."""
    t, s = ctx.tables, ctx.settings
    due = ctx.commit("expiring", lifecycle.expire_articles(t.published_news, s))
    ctx.commit_changes("expired_news", lifecycle.archive_rows(t.published_news, s))
    ctx.commit_changes("sitemap_urls", lifecycle.deindex_expired(t.sitemap_urls, due, s))
    ctx.commit_changes("published_news", lifecycle.expire_published(lifecycle.due_for_expiry(t.published_news, s), s))
    return due


def expire_published(spark: SparkSession, base_dir: str) -> DataFrame:
    """published_news with due articles marked expired; written as a new snapshot."""
    ctx = JobContext(spark, base_dir)
    out = ctx.commit("published_news", lifecycle.expire_published(ctx.tables.published_news,
                                                                  ctx.settings))
    return out.select("news_id", "publication_status", "expired_at", "updated_at")


def archive_expired(spark: SparkSession, base_dir: str) -> DataFrame:
    """expired_news after upserting the newly expired articles; written as a new snapshot."""
    ctx = JobContext(spark, base_dir)
    t = ctx.tables
    incoming = lifecycle.archive_rows(t.published_news, ctx.settings)
    out = ctx.commit("expired_news", lifecycle.upsert_archive(t.expired_news, incoming))
    return out.select("news_id", "headline_final", "slug", "file_path", "category", "published_at",
                      "expired_at")


def archive_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Expired articles missing from the archive and orphan archive rows."""
    t = JobContext(spark, base_dir).tables
    return lifecycle.archive_gaps(t.published_news, t.expired_news)


def deindex_expired(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sitemap rows of just-expired articles, deindexed at once; sitemap_urls is patched."""
    ctx = JobContext(spark, base_dir)
    t, s = ctx.tables, ctx.settings
    due = lifecycle.expire_articles(t.published_news, s)
    patch = ctx.commit_changes("sitemap_urls", lifecycle.deindex_expired(t.sitemap_urls, due, s))
    return patch.select("news_id", "url", "status", "is_indexable", "updated_at")


def clear_old_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Articles whose vector left the dedup window; published_news is written without them."""
    ctx = JobContext(spark, base_dir)
    t, s = ctx.tables, ctx.settings
    stale = ctx.checkpoint(lifecycle.stale_embeddings(t.published_news, s).select("news_id",
                                                                                  "published_at"))
    ctx.commit("published_news", lifecycle.clear_old_embeddings(t.published_news, s))
    return stale


# ---------------------------------------------------------------- reference SQL
# DuckDB statements over the tables registered as views under their names;
# the tests compare each job with the statement of the same name.

_AS_OF = "TIMESTAMPTZ '2026-03-04 10:00:00+00'"
_DUE = f"publication_status = 'published' AND published_at + INTERVAL 30 DAY <= {_AS_OF}"

EXPIRE_ARTICLES_SQL = f"""
SELECT news_id, file_path, slug, {_AS_OF} AS expired_at FROM published_news WHERE {_DUE}
"""

EXPIRE_PUBLISHED_SQL = f"""
SELECT news_id,
       CASE WHEN {_DUE} THEN 'expired' ELSE publication_status END AS publication_status,
       CASE WHEN {_DUE} THEN {_AS_OF} ELSE expired_at END AS expired_at,
       CASE WHEN {_DUE} THEN {_AS_OF} ELSE updated_at END AS updated_at
FROM published_news
"""

ARCHIVE_EXPIRED_SQL = f"""
SELECT news_id, headline_final, slug, file_path, category, published_at, {_AS_OF} AS expired_at
FROM published_news WHERE {_DUE}
UNION ALL
SELECT news_id, headline_final, slug, file_path, category, published_at, expired_at
FROM expired_news WHERE news_id NOT IN (SELECT news_id FROM published_news WHERE {_DUE})
"""

ARCHIVE_GAPS_SQL = """
SELECT coalesce(p.news_id, a.news_id) AS news_id,
       CASE WHEN p.publication_status = 'expired' AND a.news_id IS NULL THEN 'missing_archive'
            ELSE 'orphan_archive' END AS gap,
       coalesce(p.published_at, a.published_at) AS published_at
FROM published_news p FULL OUTER JOIN expired_news a ON p.news_id = a.news_id
WHERE (p.publication_status = 'expired' AND a.news_id IS NULL)
   OR (a.news_id IS NOT NULL AND (p.news_id IS NULL OR p.publication_status = 'published'))
"""

DEINDEX_EXPIRED_SQL = f"""
SELECT u.news_id, u.url, u.status, false AS is_indexable, {_AS_OF} AS updated_at
FROM sitemap_urls u WHERE u.news_id IN (SELECT news_id FROM published_news WHERE {_DUE})
"""

CLEAR_OLD_EMBEDDINGS_SQL = f"""
SELECT news_id, published_at FROM published_news
WHERE embedding IS NOT NULL AND published_at < {_AS_OF} - INTERVAL 5 DAY
"""
