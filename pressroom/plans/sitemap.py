"""Sitemap jobs: sync after publication, reconcile of expired URLs, and their reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pressroom.operators import sitemap
from pressroom.operators.ranking import side_by_side
from pressroom.plans.context import JobContext

# Hash of the robots file a run is about to publish. Callers that rebuild it
# pass its hash; without one the robots file always counts as changed.
DEFAULT_ROBOTS_HASH = None


def indexable_urls(spark: SparkSession, base_dir: str) -> DataFrame:
    """URLs that belong in the sitemap now."""
    ctx = JobContext(spark, base_dir)
    return sitemap.indexable_urls(ctx.tables.sitemap_urls, ctx.settings)


def build_sitemap(spark: SparkSession, base_dir: str) -> DataFrame:
    """The sitemap XML in shards with counts and hashes."""
    ctx = JobContext(spark, base_dir)
    return sitemap.build_sitemap(ctx.tables.sitemap_urls, ctx.settings)


def detect_changes(spark: SparkSession, base_dir: str, robots_hash_new: str | None = None) -> DataFrame:
    """Whether the rebuilt sitemap and robots file differ from the last committed ones."""
    ctx = JobContext(spark, base_dir)
    t = ctx.tables
    return sitemap.detect_changes(t.sitemap_urls, t.sitemap_log, robots_hash_new, ctx.settings)


def stamp_sitemap(spark: SparkSession, base_dir: str,
                  column: str = "sitemap_included_at") -> DataFrame:
    """Stamps the included (or submitted) URLs; writes sitemap_urls."""
    ctx = JobContext(spark, base_dir)
    stamped = ctx.commit("sitemap_urls", sitemap.stamp_sitemap(ctx.tables.sitemap_urls, column,
                                                                 ctx.settings))
    return stamped.select("news_id", "sitemap_included_at", "search_console_submitted_at",
                          "updated_at")


def log_sitemap_run(spark: SparkSession, base_dir: str, run_type: str = "sync_on_publish",
                    robots_hash_new: str | None = None) -> DataFrame:
    """Appends the observability row of one regeneration to sitemap_log."""
    ctx = JobContext(spark, base_dir)
    t = ctx.tables
    row = ctx.checkpoint(
        sitemap.log_row(t.sitemap_urls, t.sitemap_log, t.published_news, run_type,
                        robots_hash_new, ctx.settings)
    )
    ctx.append("sitemap_log", row)
    return row.select("id", "run_type", "ran_at", "url_count", "xml_hash", "committed",
                      "divergence_count")


def needs_submission(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether the last committed sitemap still has to be submitted."""
    return sitemap.needs_submission(JobContext(spark, base_dir).tables.sitemap_log)


def sitemap_status(spark: SparkSession, base_dir: str) -> DataFrame:
    """One-row dashboard of the sitemap."""
    ctx = JobContext(spark, base_dir)
    t = ctx.tables
    return sitemap.sitemap_status(t.sitemap_log, t.sitemap_urls, t.published_news, ctx.settings)


def sitemap_divergence_detail(spark: SparkSession, base_dir: str) -> DataFrame:
    """Articles behind the live-versus-indexable divergence."""
    ctx = JobContext(spark, base_dir)
    t = ctx.tables
    return sitemap.sitemap_divergence_detail(t.sitemap_urls, t.published_news, ctx.settings)


def rebuild_and_log(ctx: JobContext, run_type: str, robots_hash_new: str | None) -> DataFrame:
    """Rebuilds the sitemap, commits the shards when the hash changed, stamps and logs."""
    t, s = ctx.tables, ctx.settings
    row = ctx.checkpoint(
        sitemap.log_row(t.sitemap_urls, t.sitemap_log, t.published_news, run_type,
                        robots_hash_new, s)
    )
    if row.where(F.col("committed")).limit(1).count() > 0:
        ctx.commit("sitemap_files", sitemap.build_sitemap(t.sitemap_urls, s))
        stamp_live(ctx, "sitemap_included_at")
    ctx.append("sitemap_log", row)
    return row


def stamp_live(ctx: JobContext, column: str) -> None:
    """Stamps the indexable URLs; rows of articles without one are not written again."""
    urls = ctx.tables.sitemap_urls
    live = sitemap.indexable_urls(urls, ctx.settings).select("news_id")
    ctx.commit_changes("sitemap_urls", sitemap.stamp_sitemap(urls.join(live, "news_id", "left_semi"), column, ctx.settings))


def submit_sitemap(spark: SparkSession, base_dir: str) -> DataFrame:
    """Logs that the last committed sitemap was submitted and stamps its URLs; no row when nothing was due."""
    return submit(JobContext(spark, base_dir))


def submit(ctx: JobContext) -> DataFrame:
    """:func:`submit_sitemap` on a job context, which then holds the new table states.

    ``urls_stamped`` counts the submitted URLs; the log doesn't keep it.
    """
    columns = ["id", "run_type", "ran_at", "gsc_submitted_at", "committed"]
    row = ctx.checkpoint(sitemap.submission_row(ctx.tables.sitemap_log, ctx.settings))
    live = sitemap.indexable_urls(ctx.tables.sitemap_urls, ctx.settings).agg(F.count("*").alias("urls_stamped"))
    if not row.isEmpty():
        ctx.append("sitemap_log", row)
        stamp_live(ctx, "search_console_submitted_at")
    return side_by_side(row.select(*columns), live)


def sync_on_publish(ctx: JobContext, published: DataFrame,
                    robots_hash_new: str | None = DEFAULT_ROBOTS_HASH) -> DataFrame:
    """New sitemap rows for live articles lacking one, then rebuild and log."""
    t = ctx.tables
    new_rows = ctx.append("sitemap_urls", sitemap.new_sitemap_rows(published, t.sitemap_urls, ctx.settings))
    rebuild_and_log(ctx, "sync_on_publish", robots_hash_new)
    return new_rows


def sitemap_sync_on_publish(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sitemap rows added for live articles that had none."""
    ctx = JobContext(spark, base_dir)
    added = sync_on_publish(ctx, ctx.tables.published_news)
    return added.select("news_id", "url", "status", "is_indexable", "published_at", "expires_at")


def sitemap_reconcile(spark: SparkSession, base_dir: str,
                      robots_hash_new: str | None = DEFAULT_ROBOTS_HASH) -> DataFrame:
    """Retires URLs past expiry or whose article expired; rebuilds and logs when any."""
    return reconcile(JobContext(spark, base_dir), robots_hash_new)


def reconcile(ctx: JobContext, robots_hash_new: str | None = DEFAULT_ROBOTS_HASH) -> DataFrame:
    """:func:`sitemap_reconcile` on a job context, which then holds the new table states."""
    t = ctx.tables
    retired = ctx.checkpoint(sitemap.reconcile(t.sitemap_urls, t.published_news, ctx.settings))
    if not retired.isEmpty():
        ctx.commit_changes("sitemap_urls", retired.drop("reason"))
        rebuild_and_log(ctx, "reconcile_expired", robots_hash_new)
    return retired.select("news_id", "url", "status", "is_indexable", "reason")


# ---------------------------------------------------------------- reference SQL
# DuckDB statements over the tables registered as views under their names;
# the tests compare each job with the statement of the same name.

_AS_OF = "TIMESTAMPTZ '2026-03-04 10:00:00+00'"
_INDEXABLE = f"status = 'published' AND is_indexable AND expires_at > {_AS_OF}"
_LAST_COMMIT = """
(SELECT * FROM sitemap_log WHERE committed ORDER BY ran_at DESC, id DESC LIMIT 1)
"""

INDEXABLE_URLS_SQL = f"SELECT news_id, url, lastmod FROM sitemap_urls WHERE {_INDEXABLE}"

_ENTRY = (
    "'<url><loc>' || replace(replace(replace(replace(replace(url, '&', '&amp;'), '<', '&lt;'), "
    "'>', '&gt;'), '\"', '&quot;'), '''', '&apos;') || '</loc><lastmod>' || "
    "strftime(timezone('UTC', lastmod), '%Y-%m-%dT%H:%M:%SZ') || '</lastmod></url>'"
)

BUILD_SITEMAP_SQL = f"""
WITH e AS (SELECT url, news_id, {_ENTRY} AS entry,
                  (row_number() OVER (ORDER BY url, news_id) - 1) // 50000 AS shard
           FROM sitemap_urls WHERE {_INDEXABLE}),
d AS (SELECT shard::INTEGER AS shard, count(*)::INTEGER AS url_count,
             '<?xml version="1.0" encoding="UTF-8"?><urlset xmlns="http://www.sitemaps.org/schemas/sitemap/0.9">'
             || string_agg(entry, '' ORDER BY url, news_id) || '</urlset>' AS xml
      FROM e GROUP BY shard)
SELECT shard, url_count, xml, sha256(xml) AS xml_hash FROM d
"""

DETECT_CHANGES_SQL = f"""
WITH e AS (SELECT url, news_id, {_ENTRY} AS entry FROM sitemap_urls WHERE {_INDEXABLE}),
d AS (SELECT '<?xml version="1.0" encoding="UTF-8"?><urlset xmlns="http://www.sitemaps.org/schemas/sitemap/0.9">'
             || coalesce(string_agg(entry, '' ORDER BY url, news_id), '') || '</urlset>' AS xml FROM e),
c AS {_LAST_COMMIT}
SELECT sha256(d.xml) AS new_hash, c.xml_hash AS last_hash, c.robots_hash AS last_robots_hash,
       coalesce(sha256(d.xml) <> c.xml_hash, true) AS changed, true AS robots_changed
FROM d LEFT JOIN c ON true
"""

STAMP_SITEMAP_SQL = f"""
SELECT news_id,
       CASE WHEN {_INDEXABLE} THEN {_AS_OF} ELSE sitemap_included_at END AS sitemap_included_at,
       search_console_submitted_at,
       CASE WHEN {_INDEXABLE} THEN {_AS_OF} ELSE updated_at END AS updated_at
FROM sitemap_urls
"""

NEEDS_SUBMISSION_SQL = f"""
WITH c AS {_LAST_COMMIT}, s AS (SELECT max(gsc_submitted_at) AS last_submitted_at FROM sitemap_log)
SELECT c.xml_hash AS last_commit_hash, c.ran_at AS last_commit_at, s.last_submitted_at,
       c.ran_at IS NOT NULL AND (s.last_submitted_at IS NULL OR s.last_submitted_at < c.ran_at) AS needs
FROM s LEFT JOIN c ON true
"""

SITEMAP_DIVERGENCE_DETAIL_SQL = f"""
WITH live AS (SELECT DISTINCT news_id FROM published_news WHERE publication_status = 'published'),
idx AS (SELECT DISTINCT news_id FROM sitemap_urls WHERE {_INDEXABLE})
SELECT news_id, 'live_only' AS side FROM live WHERE news_id NOT IN (SELECT news_id FROM idx)
UNION ALL
SELECT news_id, 'index_only' AS side FROM idx WHERE news_id NOT IN (SELECT news_id FROM live)
"""

SITEMAP_SYNC_ON_PUBLISH_SQL = """
SELECT news_id, 'https://portal.example/noticias/' || category || '/' || slug AS url,
       'published' AS status, true AS is_indexable, published_at,
       published_at + INTERVAL 30 DAY AS expires_at
FROM published_news
WHERE publication_status = 'published' AND slug IS NOT NULL AND category IS NOT NULL
  AND news_id NOT IN (SELECT news_id FROM sitemap_urls)
"""

SITEMAP_RECONCILE_SQL = f"""
SELECT u.news_id, u.url, 'expired' AS status, false AS is_indexable,
       CASE WHEN u.expires_at <= {_AS_OF} THEN 'lifetime' ELSE 'article' END AS reason
FROM sitemap_urls u
WHERE u.status = 'published'
  AND (u.expires_at <= {_AS_OF}
       OR u.news_id IN (SELECT news_id FROM published_news WHERE publication_status = 'expired'))
"""
