"""The public sitemap: URL rows, XML shards, change detection, the run log and its dashboard."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pressroom.config import Settings
from pressroom.functions.text import xml_escape
from pressroom.functions.times import ts, utc_iso_seconds
from pressroom.operators.ranking import side_by_side
from pressroom.sources.tables import SCHEMAS

XML_HEAD = (
    '<?xml version="1.0" encoding="UTF-8"?>'
    '<urlset xmlns="http://www.sitemaps.org/schemas/sitemap/0.9">'
)
XML_TAIL = "</urlset>"

# The smallest parts, by hash, that the sitemap splits into; a power of two.
BUCKETS = 1 << 16

# Entries that are joined before the whole sitemap is hashed.
PIECE_URLS = 100

LOG_RUN_TYPES = ("sync_on_publish", "reconcile_expired")


def indexable_urls(urls: DataFrame, settings: Settings) -> DataFrame:
    """URLs that belong in the sitemap now: published, indexable, not yet expired."""
    return urls.where(
        (F.col("status") == "published")
        & F.col("is_indexable")
        & (F.col("expires_at") > ts(settings.as_of))
    ).select("news_id", "url", "lastmod")


def _entry():
    return F.concat(
        F.lit("<url><loc>"),
        xml_escape(F.col("url")),
        F.lit("</loc><lastmod>"),
        utc_iso_seconds(F.col("lastmod")),
        F.lit("</lastmod></url>"),
    )


def _render(group_cols: list[str], entries: DataFrame) -> DataFrame:
    """One XML document per group, URLs ascending. A group holds at most one
    shard of URLs, so the string it builds is bounded."""
    docs = entries.groupBy(*group_cols).agg(
        F.sort_array(F.collect_list(F.struct("url", "entry"))).alias("_e"),
        F.count(F.lit(1)).cast("int").alias("url_count"),
    )
    xml = F.concat(
        F.lit(XML_HEAD), F.array_join(F.transform("_e", lambda x: x["entry"]), ""), F.lit(XML_TAIL)
    )
    return docs.select(*group_cols, "url_count", xml.alias("xml")).withColumn(
        "xml_hash", F.sha2(F.col("xml"), 256)
    )


def _shards(live: DataFrame, size: int) -> DataFrame:
    """``bucket`` and ``shard`` of every bucket of URLs.

    All URLs make one shard; one with more than ``size`` URLs splits in two by
    the next bit of the bucket, and so on. A shard keeps its number until it
    splits itself. There are at most ``BUCKETS`` rows.
    """
    counts = live.groupBy("bucket").agg(F.count(F.lit(1)).alias("urls"))
    levels = F.sequence(F.lit(0), F.lit(BUCKETS.bit_length() - 1))
    parts = counts.withColumn("level", F.explode(levels)).withColumn("parts", F.expr("shiftleft(1, level)"))
    parts = parts.withColumn("shard", (F.col("parts") - 1 + F.pmod("bucket", "parts")).cast("int"))
    small = parts.groupBy("shard").agg(F.sum("urls").alias("urls")).where(
        (F.col("urls") <= size) | (F.col("shard") >= BUCKETS - 1)
    )
    # shards of a split have higher numbers than the shard they come from
    return parts.join(small.select("shard"), "shard").groupBy("bucket").agg(F.min("shard").alias("shard"))


def build_sitemap(urls: DataFrame, settings: Settings) -> DataFrame:
    """The sitemap in shards of at most ``sitemap_shard_size`` URLs.

    A hash of the URL decides its shard, so the shards do not depend on row
    order, and a new URL changes one shard alone; when that shard is full, it
    splits in two. Shard numbers have gaps after a split. Only URLs that share
    one of the ``BUCKETS`` smallest parts, as copies of one URL do, never split.
    """
    live = indexable_urls(urls, settings).withColumn("entry", _entry())
    live = live.withColumn("bucket", F.pmod(F.xxhash64("url"), F.lit(BUCKETS)).cast("int"))
    sharded = live.join(F.broadcast(_shards(live, settings.sitemap_shard_size)), "bucket")
    return _render(["shard"], sharded).select("shard", "url_count", "xml", "xml_hash")


def sitemap_hash(urls: DataFrame, settings: Settings) -> DataFrame:
    """``new_hash``: the hash of the whole sitemap as one document, which is never built.

    Tasks sort the entries by range and join neighbours to pieces; one task
    then hashes the pieces in order as they stream by, in constant memory.
    """
    live = indexable_urls(urls, settings).select("url", _entry().alias("entry")).where(F.col("entry").isNotNull())
    ordered = live.repartitionByRange("url").sortWithinPartitions("url", "entry")

    def join_neighbours(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        done = 0
        for part in parts:
            piece = done + np.arange(len(part)) // PIECE_URLS
            joined = part.groupby(["range", piece])["entry"].agg("".join)
            yield joined.rename_axis(["range", "piece"]).reset_index()
            done += len(joined)

    def digest(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        whole = hashlib.sha256(XML_HEAD.encode())
        for part in parts:
            for entries in part["entry"]:
                whole.update(entries.encode())
        whole.update(XML_TAIL.encode())
        yield pd.DataFrame({"new_hash": [whole.hexdigest()]})

    pieces = ordered.select(F.spark_partition_id().alias("range"), "entry").mapInPandas(
        join_neighbours, "range int, piece long, entry string"
    )
    hashed = pieces.repartition(1).sortWithinPartitions("range", "piece").mapInPandas(digest, "new_hash string")
    # an empty sitemap may have no task to hash it
    empty = hashlib.sha256((XML_HEAD + XML_TAIL).encode()).hexdigest()
    return hashed.agg(F.coalesce(F.max("new_hash"), F.lit(empty)).alias("new_hash"))


def last_committed(log: DataFrame) -> DataFrame:
    """One row: the committed log row with the latest ran_at (ties: highest id), or nulls."""
    best = log.where(F.col("committed")).agg(
        F.max(F.struct("ran_at", "id", "url_count", "xml_hash", "robots_hash")).alias("c")
    )
    return best.select(
        F.col("c.ran_at").alias("commit_at"),
        F.col("c.id").alias("commit_id"),
        F.col("c.url_count").alias("commit_url_count"),
        F.col("c.xml_hash").alias("commit_hash"),
        F.col("c.robots_hash").alias("commit_robots_hash"),
    )


def detect_changes(urls: DataFrame, log: DataFrame, robots_hash_new: str | None,
                   settings: Settings) -> DataFrame:
    """Whether the rebuilt sitemap and robots file differ from the last committed ones."""
    doc = sitemap_hash(urls, settings)
    last = last_committed(log)
    robots = F.lit(robots_hash_new).cast("string")
    joined = side_by_side(doc, last)
    return joined.select(
        "new_hash",
        F.col("commit_hash").alias("last_hash"),
        F.col("commit_robots_hash").alias("last_robots_hash"),
        F.coalesce(F.col("new_hash") != F.col("commit_hash"), F.lit(True)).alias("changed"),
        F.coalesce(robots != F.col("commit_robots_hash"), F.lit(True)).alias("robots_changed"),
    )


def stamp_sitemap(urls: DataFrame, column: str, settings: Settings) -> DataFrame:
    """Indexable rows get ``column`` and updated_at set to as_of; other rows unchanged."""
    if column not in ("sitemap_included_at", "search_console_submitted_at"):
        raise ValueError(f"cannot stamp {column!r}")
    live = (
        (F.col("status") == "published")
        & F.col("is_indexable")
        & (F.col("expires_at") > ts(settings.as_of))
    )
    as_of = ts(settings.as_of)
    return urls.withColumn(column, F.when(live, as_of).otherwise(F.col(column))).withColumn(
        "updated_at", F.when(live, as_of).otherwise(F.col("updated_at"))
    )


def live_count(published: DataFrame) -> DataFrame:
    return published.where(F.col("publication_status") == "published").agg(
        F.count(F.lit(1)).alias("live")
    )


def log_row(urls: DataFrame, log: DataFrame, published: DataFrame, run_type: str,
            robots_hash_new: str | None, settings: Settings) -> DataFrame:
    """The observability row of one regeneration, id after every existing id."""
    if run_type not in LOG_RUN_TYPES:
        raise ValueError(f"unknown run type {run_type!r}")
    change = detect_changes(urls, log, robots_hash_new, settings)
    count = indexable_urls(urls, settings).agg(F.count(F.lit(1)).cast("int").alias("url_count"))
    next_id = log.agg((F.coalesce(F.max("id"), F.lit(0)) + 1).alias("id"))
    row = side_by_side(next_id, count, change, live_count(published))
    return row.select(
        F.col("id").cast("bigint").alias("id"),
        F.lit(run_type).alias("run_type"),
        ts(settings.as_of).alias("ran_at"),
        "url_count",
        F.col("new_hash").alias("xml_hash"),
        F.lit(robots_hash_new).cast("string").alias("robots_hash"),
        F.col("changed").alias("committed"),
        F.lit(None).cast("timestamp").alias("gsc_submitted_at"),
        (F.col("live") - F.col("url_count")).cast("int").alias("divergence_count"),
        F.lit(None).cast("string").alias("error_message"),
    )


def needs_submission(log: DataFrame) -> DataFrame:
    """Whether the last committed sitemap still has to be submitted."""
    last = last_committed(log)
    submitted = log.agg(F.max("gsc_submitted_at").alias("last_submitted_at"))
    row = side_by_side(last, submitted)
    needs = F.col("commit_at").isNotNull() & (
        F.col("last_submitted_at").isNull() | (F.col("last_submitted_at") < F.col("commit_at"))
    )
    return row.select(
        F.col("commit_hash").alias("last_commit_hash"),
        F.col("commit_at").alias("last_commit_at"),
        "last_submitted_at",
        needs.alias("needs"),
    )


def submission_row(log: DataFrame, settings: Settings) -> DataFrame:
    """The log row of submitting the last committed sitemap; no row when no submission is due.

    Counts and hashes stay null: they belong to the run that built the sitemap.
    """
    next_id = log.agg((F.coalesce(F.max("id"), F.lit(0)) + 1).alias("id"))
    row = side_by_side(next_id, needs_submission(log).select("needs"))
    values = {
        "id": F.col("id"),
        "run_type": F.lit("gsc_submit"),
        "ran_at": ts(settings.as_of),
        "committed": F.lit(False),
        "gsc_submitted_at": ts(settings.as_of),
    }
    return row.where("needs").select(
        *(values.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in SCHEMAS["sitemap_log"].fields)
    )


def sitemap_status(log: DataFrame, urls: DataFrame, published: DataFrame,
                   settings: Settings) -> DataFrame:
    """One-row dashboard; global aggregates, so empty tables still give one row."""
    gen = log.where(F.col("run_type").isin(*LOG_RUN_TYPES)).agg(
        F.max("ran_at").alias("ultima_geracao_at")
    )
    gsc = log.agg(F.max("gsc_submitted_at").alias("ultima_submissao_gsc_at"))
    idx = indexable_urls(urls, settings).agg(F.count(F.lit(1)).alias("urls_indexaveis_agora"))
    live = live_count(published).withColumnRenamed("live", "publicadas_vivas_agora")
    row = side_by_side(gen, last_committed(log), gsc, idx, live)
    return row.select(
        "ultima_geracao_at",
        F.col("commit_url_count").alias("ultimo_commit_url_count"),
        F.col("commit_hash").alias("ultimo_commit_hash"),
        "ultima_submissao_gsc_at",
        "urls_indexaveis_agora",
        "publicadas_vivas_agora",
        (F.col("publicadas_vivas_agora") - F.col("urls_indexaveis_agora")).alias("divergencia_agora"),
    )


def sitemap_divergence_detail(urls: DataFrame, published: DataFrame,
                              settings: Settings) -> DataFrame:
    """The articles behind the divergence: live without a URL, or a URL without a live article."""
    live = published.where(F.col("publication_status") == "published").select(
        "news_id", F.lit(True).alias("_live")
    ).distinct()
    idx = indexable_urls(urls, settings).select("news_id", F.lit(True).alias("_idx")).distinct()
    joined = live.join(idx, "news_id", "full_outer")
    side = F.when(F.col("_live") & F.col("_idx").isNull(), "live_only").when(
        F.col("_idx") & F.col("_live").isNull(), "index_only"
    )
    return joined.select("news_id", side.alias("side")).where(F.col("side").isNotNull())


def new_sitemap_rows(published: DataFrame, urls: DataFrame, settings: Settings) -> DataFrame:
    """Sitemap rows for live articles that have none; existing rows stay frozen."""
    live = published.where(
        (F.col("publication_status") == "published")
        & F.col("slug").isNotNull()
        & F.col("category").isNotNull()
    )
    missing = live.join(urls.select("news_id"), "news_id", "left_anti")
    as_of = ts(settings.as_of)
    url = F.concat(
        F.lit(settings.base_url.rstrip("/") + "/noticias/"), F.col("category"), F.lit("/"), F.col("slug")
    )
    expires = F.col("published_at") + F.make_dt_interval(F.lit(settings.lifetime_days))
    return missing.select(
        "news_id",
        url.alias("url"),
        "slug",
        "category",
        F.lit("published").alias("status"),
        F.lit(True).alias("is_indexable"),
        "published_at",
        expires.alias("expires_at"),
        as_of.alias("lastmod"),
        F.lit(None).cast("timestamp").alias("sitemap_included_at"),
        F.lit(None).cast("timestamp").alias("search_console_submitted_at"),
        as_of.alias("created_at"),
        as_of.alias("updated_at"),
    )


def reconcile(urls: DataFrame, published: DataFrame, settings: Settings) -> DataFrame:
    """Sitemap rows to retire: still published but past expiry or whose article expired.

    Selection ignores ``is_indexable``, so rows the expiry hook already
    deindexed are still retired and trigger a rebuild.
    """
    as_of = ts(settings.as_of)
    expired = published.where(F.col("publication_status") == "expired").select(
        "news_id", F.lit(True).alias("_art_expired")
    ).distinct()
    cand = urls.where(F.col("status") == "published").join(expired, "news_id", "left")
    lifetime = F.col("expires_at") <= as_of
    chosen = cand.where(lifetime | F.coalesce(F.col("_art_expired"), F.lit(False)))
    return chosen.withColumn("reason", F.when(lifetime, "lifetime").otherwise("article")).withColumn(
        "status", F.lit("expired")
    ).withColumn("is_indexable", F.lit(False)).withColumn("updated_at", as_of).drop("_art_expired")
