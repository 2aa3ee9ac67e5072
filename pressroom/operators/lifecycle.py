"""Article lifetime: expiry after 30 days, the archive, deindexing and old vectors."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pressroom.config import Settings
from pressroom.functions.times import ts

ARCHIVE_COLUMNS = (
    "news_id",
    "headline_final",
    "summary_short",
    "slug",
    "file_path",
    "source_url",
    "source_name",
    "category",
    "published_at",
    "expired_at",
)


def due_for_expiry(published: DataFrame, settings: Settings) -> DataFrame:
    """Live articles with ``published_at + lifetime <= as_of``.

    The bound is a literal, so the filter reaches the parquet scan.
    """
    limit = ts(settings.days_before(settings.lifetime_days))
    return published.where(
        (F.col("publication_status") == "published") & (F.col("published_at") <= limit)
    )


def expire_articles(published: DataFrame, settings: Settings) -> DataFrame:
    """The articles expiring in this run with the files to delete."""
    return due_for_expiry(published, settings).select(
        "news_id", "file_path", "slug", ts(settings.as_of).alias("expired_at")
    )


def expire_published(published: DataFrame, settings: Settings) -> DataFrame:
    """published_news with due articles marked expired; every other row unchanged."""
    limit = ts(settings.days_before(settings.lifetime_days))
    as_of = ts(settings.as_of)
    due = (F.col("publication_status") == "published") & (F.col("published_at") <= limit)
    return published.select(
        *[
            F.when(due, F.lit("expired")).otherwise(F.col(c)).alias(c)
            if c == "publication_status"
            else F.when(due, as_of).otherwise(F.col(c)).alias(c)
            if c in ("expired_at", "updated_at")
            else F.col(c)
            for c in published.columns
        ]
    )


def archive_rows(published: DataFrame, settings: Settings) -> DataFrame:
    """Archive projection of the articles expiring now: no vector, image or long summary."""
    due = due_for_expiry(published, settings)
    return due.select(
        *[ts(settings.as_of).alias(c) if c == "expired_at" else F.col(c) for c in ARCHIVE_COLUMNS]
    )


def upsert_archive(archive: DataFrame, incoming: DataFrame) -> DataFrame:
    """Incoming rows replace archive rows of the same id; others stay."""
    kept = archive.join(incoming.select("news_id"), "news_id", "left_anti")
    return kept.select(*ARCHIVE_COLUMNS).unionByName(incoming.select(*ARCHIVE_COLUMNS))


def archive_gaps(published: DataFrame, archive: DataFrame) -> DataFrame:
    """Expired articles missing from the archive, and archive rows whose article is not expired."""
    p = published.select(
        "news_id", F.col("publication_status").alias("_st"), F.col("published_at").alias("_p_at")
    )
    a = archive.select("news_id", F.col("published_at").alias("_a_at"), F.lit(True).alias("_in_a"))
    joined = p.join(a, "news_id", "full_outer")
    in_a = F.coalesce(F.col("_in_a"), F.lit(False))
    gap = F.when((F.col("_st") == "expired") & ~in_a, "missing_archive").when(
        in_a & (F.col("_st").isNull() | (F.col("_st") == "published")), "orphan_archive"
    )
    return joined.select(
        "news_id", gap.alias("gap"), F.coalesce(F.col("_p_at"), F.col("_a_at")).alias("published_at")
    ).where(F.col("gap").isNotNull())


def deindex_expired(urls: DataFrame, expiring: DataFrame, settings: Settings) -> DataFrame:
    """Sitemap rows of just-expired articles with ``is_indexable`` false.

    Status and expiry stay as stored, so the next reconcile still retires them.
    """
    hit = urls.join(expiring.select("news_id"), "news_id", "left_semi")
    return hit.withColumn("is_indexable", F.lit(False)).withColumn(
        "updated_at", ts(settings.as_of)
    )


def patch_by_id(table: DataFrame, patch: DataFrame) -> DataFrame:
    """Rows of ``patch`` replace rows of ``table`` with the same news_id."""
    kept = table.join(patch.select("news_id"), "news_id", "left_anti")
    return kept.unionByName(patch.select(*table.columns))


def stale_embeddings(published: DataFrame, settings: Settings) -> DataFrame:
    """Articles holding a vector but published before the dedup window."""
    since = ts(settings.days_before(settings.dedup_window_days))
    return published.where(F.col("embedding").isNotNull() & (F.col("published_at") < since))


def clear_old_embeddings(published: DataFrame, settings: Settings) -> DataFrame:
    """published_news with vectors outside the dedup window set to null."""
    since = ts(settings.days_before(settings.dedup_window_days))
    old = F.col("published_at") < since
    return published.withColumn(
        "embedding", F.when(old, F.lit(None).cast("array<float>")).otherwise(F.col("embedding"))
    )
