"""The daily edition: queue, gate, top three, summaries, rendering and the published table."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pressroom.config import UNKNOWN_TIER, Settings
from pressroom.functions.replies import parsed_replies
from pressroom.functions.text import collapse_spaces, first_chars, slugify
from pressroom.functions.times import local_date, ts
from pressroom.operators.dedup import approved_pool
from pressroom.operators.ranking import global_position, top_k_per_group

# Columns of published_news an incoming article overwrites, nulls included.
PUBLISHED_PAYLOAD = (
    "headline_final",
    "summary_short",
    "summary_full",
    "slug",
    "file_path",
    "source_url",
    "image_url",
    "source_name",
    "category",
    "publication_status",
    "published_at",
    "expired_at",
    "embedding",
)


def clears_gate(settings: Settings) -> Column:
    """relevance_score at or above the gate, compared as decimals so the scan can use it."""
    return F.col("relevance_score") >= F.lit(Decimal(str(settings.min_score)))


def queue_order() -> list[Column]:
    return [F.col("relevance_score").desc(), F.col("created_at").asc(), F.col("news_id").asc()]


def edition_order() -> list[Column]:
    """Score, then authority, then the oldest, then the id."""
    return [
        F.col("relevance_score").desc(),
        F.col("tier").desc(),
        F.col("created_at").asc(),
        F.col("news_id").asc(),
    ]


def approved_queue(raw: DataFrame, checkpoint=None) -> DataFrame:
    """The whole approved pool numbered best first (``queue_pos``)."""
    pool = approved_pool(raw).select("news_id", "relevance_score", "created_at")
    ranked = global_position(pool, queue_order(), "queue_pos", checkpoint)
    return ranked.select("news_id", "queue_pos", "relevance_score", "created_at")


def with_source_tier(items: DataFrame, tiers: DataFrame) -> DataFrame:
    """Adds ``tier`` by exact source name; unknown or null sources get 0.4.

    The tier table is a short curated list, broadcast once its size is counted.
    """
    t = tiers.select("source_name", F.col("tier").alias("_tier")).dropDuplicates(["source_name"])
    return items.join(t, "source_name", "left").withColumn(
        "tier", F.coalesce(F.col("_tier"), F.lit(UNKNOWN_TIER))
    ).drop("_tier")


def select_top(items: DataFrame, tiers: DataFrame, settings: Settings) -> DataFrame:
    """Gate at ``min_score`` and keep the best ``top_k``; may return nothing.

    ``orderBy().limit()`` plans as a distributed take-ordered: each partition
    keeps its own top k before the final merge.
    """
    gated = with_source_tier(items.where(clears_gate(settings)), tiers)
    top = gated.orderBy(*edition_order()).limit(settings.top_k)
    # at most k rows remain, so numbering them in one window is free
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*edition_order())))


def past_contenders(raw: DataFrame, settings: Settings) -> DataFrame:
    """Items above the gate that are or were in the running for an edition."""
    return raw.where(
        F.col("status").isin("approved", "published")
        | F.col("qa_flags").startswith("rejected_nao_top3")
    ).where(clears_gate(settings))


def daily_top3_replay(raw: DataFrame, tiers: DataFrame, settings: Settings) -> DataFrame:
    """The gate-and-top-k choice replayed for every edition date (São Paulo calendar)."""
    items = past_contenders(raw, settings)
    dated = with_source_tier(items, tiers).withColumn(
        "edition_date", local_date(F.col("created_at"), settings.edition_zone)
    )
    ranked = top_k_per_group(dated, ["edition_date"], edition_order(), settings.top_k)
    return ranked.select(
        "edition_date", F.col("rank").cast("int").alias("rank"), "news_id", "relevance_score"
    )


def embedding_inputs(raw: DataFrame, settings: Settings) -> DataFrame:
    """Headline, a space and the first 700 summary characters, white space collapsed."""
    text = F.concat(
        F.coalesce(F.col("headline_original"), F.lit("")),
        F.lit(" "),
        F.coalesce(first_chars(F.col("summary_original"), settings.embed_summary_chars), F.lit("")),
    )
    return approved_pool(raw).select("news_id", collapse_spaces(text).alias("input_text"))


def summary_requests(raw: DataFrame, pages: DataFrame, settings: Settings) -> DataFrame:
    """Summary-writing request of each approved item that clears the gate.

    ``pages`` is the output of :func:`pressroom.sources.pages.extract_pages`.
    """
    gated = approved_pool(raw).where(clears_gate(settings))
    body = pages.select(F.col("url").alias("source_url"), "body_text")
    joined = gated.join(body, "source_url", "left")
    source = F.when(
        F.coalesce(F.col("body_text"), F.lit("")) != "", F.col("body_text")
    ).otherwise(F.coalesce(F.col("summary_original"), F.lit("")))
    text = F.concat(
        F.lit("TÍTULO: "),
        F.coalesce(F.col("headline_original"), F.lit("")),
        F.lit("\nCATEGORIA: "),
        F.coalesce(F.col("primary_tag"), F.lit("")),
        F.lit("\n\nTEXTO: "),
        first_chars(source, settings.summary_body_chars),
    )
    return joined.select("news_id", text.alias("request_text"))


def parse_summaries(responses: DataFrame, settings: Settings) -> DataFrame:
    """Long summary, its first sentence and the category of each resumo reply."""
    parsed = parsed_replies(responses, "resumo")
    usable = F.col("usable") & F.coalesce(F.col("resumo") != "", F.lit(False))
    first = F.regexp_extract(F.col("resumo"), r"(?s)^(.*?[.!?])(?=\s|$)", 1)
    short = F.when(first != "", first).otherwise(F.col("resumo"))
    category = F.when(F.col("categoria").isin(*settings.categories), F.col("categoria"))
    return parsed.select(
        "news_id",
        usable.alias("usable"),
        F.when(usable, F.col("resumo")).alias("summary_full"),
        F.when(usable, short).alias("summary_short"),
        F.when(usable, category).alias("category"),
    )


def article_fields(items: DataFrame, summaries: DataFrame, settings: Settings) -> DataFrame:
    """Adds headline_final, slug, category, file_path and the summaries to raw items."""
    s = summaries.select(
        "news_id",
        F.col("usable").alias("_usable"),
        "summary_full",
        "summary_short",
        F.col("category").alias("_sum_category"),
    )
    out = items.join(s, "news_id", "left")
    headline = collapse_spaces(F.coalesce("headline_original", F.lit("")))
    slug = F.concat(
        slugify(headline, settings.slug_chars),
        F.lit("-"),
        F.substring("news_id", 1, 8),
    )
    category = F.coalesce(F.col("_sum_category"), F.col("primary_tag"))
    return (
        out.withColumn("headline_final", headline)
        .withColumn("slug", slug)
        .withColumn("category", category)
        .withColumn("file_path", F.concat(F.col("category"), F.lit("/"), F.col("slug"), F.lit(".md")))
        .withColumn("summary_usable", F.coalesce(F.col("_usable"), F.lit(False)))
        .drop("_usable", "_sum_category")
    )


def _yaml_string(c: Column) -> Column:
    escaped = F.replace(F.replace(F.coalesce(c, F.lit("")), F.lit("\\"), F.lit("\\\\")),
                        F.lit('"'), F.lit('\\"'))
    return F.concat(F.lit('"'), escaped, F.lit('"'))


def render_articles(raw: DataFrame, summaries: DataFrame, settings: Settings) -> DataFrame:
    """Markdown with front matter for each approved item that has a usable summary."""
    items = article_fields(approved_pool(raw), summaries, settings).where(F.col("summary_usable"))
    date = F.date_format(
        F.convert_timezone(F.current_timezone(), F.lit("UTC"), ts(settings.as_of).cast("timestamp_ntz")),
        "yyyy-MM-dd'T'HH:mm:ss'Z'",
    )
    content = F.concat(
        F.lit("---\ntitle: "), _yaml_string(F.col("headline_final")),
        F.lit("\ncategory: "), _yaml_string(F.col("category")),
        F.lit("\ndate: "), date,
        F.lit("\nsource: "), _yaml_string(F.col("source_name")),
        F.lit("\nsource_url: "), _yaml_string(F.col("source_url")),
        F.lit("\n---\n\n"), F.coalesce(F.col("summary_full"), F.lit("")), F.lit("\n"),
    )
    return items.select("news_id", "slug", "file_path", content.alias("content"))


def build_published_rows(winners: DataFrame, raw: DataFrame, summaries: DataFrame,
                         pages: DataFrame, vectors: DataFrame, settings: Settings) -> DataFrame:
    """Full published_news rows of the day's winners, vectors re-attached by id."""
    items = raw.join(winners.select("news_id"), "news_id", "left_semi")
    shaped = article_fields(items, summaries, settings)
    og = pages.select(F.col("url").alias("source_url"), F.col("og_image"))
    shaped = shaped.join(og, "source_url", "left").join(vectors, "news_id", "left")
    as_of = ts(settings.as_of)
    return shaped.select(
        "news_id",
        "headline_final",
        "summary_short",
        "summary_full",
        "slug",
        "file_path",
        "source_url",
        F.coalesce(F.col("og_image"), F.col("image_url")).alias("image_url"),
        "source_name",
        "category",
        F.lit("published").alias("publication_status"),
        as_of.alias("published_at"),
        F.lit(None).cast("timestamp").alias("expired_at"),
        "embedding",
        as_of.alias("created_at"),
        as_of.alias("updated_at"),
    )


def upsert_published(published: DataFrame, incoming: DataFrame, settings: Settings) -> DataFrame:
    """Merge incoming rows by id. Incoming values overwrite the payload, nulls
    included; an existing row keeps created_at and expired_at."""
    as_of = ts(settings.as_of)
    inc = incoming.select(
        "news_id", *[F.col(c).alias(f"_in_{c}") for c in PUBLISHED_PAYLOAD]
    ).withColumn("_in", F.lit(True))
    cur = published.withColumn("_cur", F.lit(True))
    merged = cur.join(inc, "news_id", "full_outer")
    hit = F.coalesce(F.col("_in"), F.lit(False))
    existed = F.coalesce(F.col("_cur"), F.lit(False))
    cols = []
    for c in published.columns:
        if c == "news_id":
            cols.append(F.col(c))
        elif c == "expired_at":
            cols.append(F.when(existed, F.col(c)).alias(c))
        elif c in PUBLISHED_PAYLOAD:
            cols.append(F.when(hit, F.col(f"_in_{c}")).otherwise(F.col(c)).alias(c))
        elif c == "created_at":
            cols.append(F.when(existed, F.col(c)).otherwise(as_of).alias(c))
        elif c == "updated_at":
            cols.append(F.when(hit, as_of).otherwise(F.col(c)).alias(c))
        else:
            cols.append(F.col(c))
    return merged.select(*cols)


def key_clashes(incoming: DataFrame, published: DataFrame) -> DataFrame:
    """Incoming rows whose slug or source URL belongs to another published id."""
    out = None
    for column in ("slug", "source_url"):
        mine = incoming.select("news_id", F.col(column).alias("_v")).where(F.col("_v").isNotNull())
        theirs = published.select(F.col("news_id").alias("_other"), F.col(column).alias("_v")).where(
            F.col("_v").isNotNull()
        )
        hits = (
            mine.join(theirs, "_v")
            .where(F.col("_other") != F.col("news_id"))
            .groupBy("news_id")
            .agg(F.min("_other").alias("clash_with"))
            .select("news_id", F.lit(column).alias("column"), "clash_with")
        )
        out = hits if out is None else out.unionByName(hits)
    return out


def close_unselected(raw: DataFrame, winners: DataFrame, settings: Settings) -> DataFrame:
    """Patch of every approved row: winners published, the rest closed as not in the top."""
    as_of = ts(settings.as_of)
    w = winners.select("news_id", F.lit(True).alias("_win"))
    pool = approved_pool(raw).join(w, "news_id", "left")
    win = F.coalesce(F.col("_win"), F.lit(False))
    return pool.select(
        "news_id",
        F.when(win, "published").otherwise("rejected").alias("status"),
        F.when(win, F.col("qa_flags")).otherwise("rejected_nao_top3").alias("qa_flags"),
        as_of.alias("updated_at"),
    )
