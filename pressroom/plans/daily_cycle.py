"""The whole news day in order, each job building on what the earlier ones wrote."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from pressroom.config import Settings
from pressroom.plans import ingest, lifecycle, publish, sitemap, triage
from pressroom.plans.context import JobContext
from pressroom.sources.store import SnapshotWriter
from pressroom.sources.versions import TableVersions

STEPS: tuple[Callable[[JobContext], object], ...] = (
    lambda ctx: ingest.ingest_fetches(ctx, ctx.tables.feed_fetches),
    ingest.route_pending,
    lambda ctx: triage.decide(ctx, ctx.tables.llm_responses),
    publish.publish_edition,
    lambda ctx: sitemap.sync_on_publish(ctx, ctx.tables.published_news),
    lifecycle.expire,
    sitemap.reconcile,
)


def run_day(spark: SparkSession, base_dir: str, versions: TableVersions, settings: Settings | None = None) -> JobContext:
    """Runs every step on the state the one before left; returns a context with the final tables.

    A step shows its tables to the next one only when it is done, all at once.
    Steps skip what is already done, so after a failure the day is run again.
    """
    for step in STEPS:
        ctx = JobContext(spark, base_dir, settings, versions)
        step(ctx)
        ctx.publish()
    return JobContext(spark, base_dir, settings, versions)


def daily_cycle(spark: SparkSession, base_dir: str, state: str | None = None) -> DataFrame:
    """Every article after the day, with its place in the sitemap.

    ``state`` is the folder where runs keep the changed tables; with the same
    one, the next day starts from what this one left. Without it, a new state
    starts from the tables as given.
    """
    versions = TableVersions(spark, state or SnapshotWriter(spark).path("state"))
    t = run_day(spark, base_dir, versions).tables
    urls = t.sitemap_urls.selectExpr("news_id", "url", "status AS sitemap_status", "is_indexable")
    articles = t.published_news.select("news_id", "publication_status", "published_at", "expired_at")
    return articles.join(urls, "news_id", "left")
