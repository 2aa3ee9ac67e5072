"""The daily publish run and its steps, each runnable as a job over one folder of tables.

The run: approved pool -> in-batch dedup -> dedup against recent articles ->
gray verdicts -> gate and top three -> page extraction, summaries and
markdown -> published_news upsert -> raw_news close -> sitemap sync.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pressroom.functions.times import ts
from pressroom.operators import dedup, models, publish
from pressroom.operators.sizing import restrict_to
from pressroom.plans import sitemap as sitemap_plan
from pressroom.plans.context import JobContext
from pressroom.plans.sql_fragments import AS_OF_SQL, LATEST_REPLIES_SQL, cosine_sql, trigram_sql
from pressroom.sources.pages import extract_pages as extract_page_fields


def _pool(ctx: JobContext) -> DataFrame:
    t = ctx.tables
    return dedup.pool_with_vectors(t.raw_news, t.item_embeddings)


def approved_queue(spark: SparkSession, base_dir: str) -> DataFrame:
    """The approved pool numbered best score first."""
    ctx = JobContext(spark, base_dir)
    return publish.approved_queue(ctx.tables.raw_news, ctx.checkpoint)


def with_source_tier(spark: SparkSession, base_dir: str) -> DataFrame:
    """Source authority of each approved item."""
    t = JobContext(spark, base_dir).tables
    items = dedup.approved_pool(t.raw_news).select("news_id", "source_name")
    return publish.with_source_tier(items, t.source_tiers).select("news_id", "source_name", "tier")


def select_top(spark: SparkSession, base_dir: str) -> DataFrame:
    """Best three of the gated pool, without dedup."""
    ctx = JobContext(spark, base_dir)
    top = publish.select_top(dedup.approved_pool(ctx.tables.raw_news), ctx.tables.source_tiers,
                             ctx.settings)
    return top.select("news_id", F.col("rank").cast("int").alias("rank"), "relevance_score", "tier")


def daily_top3_replay(spark: SparkSession, base_dir: str) -> DataFrame:
    """The gate-and-top-three choice for every past edition date."""
    ctx = JobContext(spark, base_dir)
    return publish.daily_top3_replay(ctx.tables.raw_news, ctx.tables.source_tiers, ctx.settings)


def dedup_batch_greedy(spark: SparkSession, base_dir: str) -> DataFrame:
    """In-pool dedup, walking the pool best first."""
    ctx = JobContext(spark, base_dir)
    return dedup.dedup_batch_greedy(_pool(ctx), ctx.settings, ctx.checkpoint)


def dedup_batch_dominated(spark: SparkSession, base_dir: str) -> DataFrame:
    """In-pool dedup dropping every item that matches a better one."""
    ctx = JobContext(spark, base_dir)
    return dedup.dedup_batch_dominated(_pool(ctx), ctx.settings)


def find_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Best recent article matching each approved item."""
    ctx = JobContext(spark, base_dir)
    return dedup.find_duplicates(_pool(ctx), ctx.tables.published_news, ctx.settings)


def dedup_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Duplicate zone of every approved item."""
    ctx = JobContext(spark, base_dir)
    return dedup.dedup_check(_pool(ctx), ctx.tables.published_news, ctx.settings)


def adjudication_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Same-event questions for the gray-zone items."""
    ctx = JobContext(spark, base_dir)
    pool = _pool(ctx)
    checks = dedup.dedup_check(pool, ctx.tables.published_news, ctx.settings)
    return dedup.adjudication_requests(pool, checks, ctx.settings)


def resolve_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Duplicate status of each approved item from its zone and verdict."""
    ctx = JobContext(spark, base_dir)
    checks = dedup.dedup_check(_pool(ctx), ctx.tables.published_news, ctx.settings)
    return dedup.resolve_duplicates(checks, ctx.tables.llm_responses)


def embedding_inputs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Text sent to the embedding model per approved item."""
    ctx = JobContext(spark, base_dir)
    return publish.embedding_inputs(ctx.tables.raw_news, ctx.settings)


def extract_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share image and body text of each fetched page URL."""
    return extract_page_fields(JobContext(spark, base_dir).tables.fetched_pages)


def summary_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Summary-writing requests for the gated pool."""
    ctx = JobContext(spark, base_dir)
    pages = extract_page_fields(ctx.tables.fetched_pages)
    return publish.summary_requests(ctx.tables.raw_news, pages, ctx.settings)


def parse_summaries(spark: SparkSession, base_dir: str) -> DataFrame:
    """Summary replies parsed into long and short summary and category."""
    ctx = JobContext(spark, base_dir)
    return publish.parse_summaries(ctx.tables.llm_responses, ctx.settings)


def render_articles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Markdown files of the approved items that have a usable summary."""
    ctx = JobContext(spark, base_dir)
    t = ctx.tables
    pool = dedup.approved_pool(t.raw_news).select("news_id")
    summaries = publish.parse_summaries(restrict_to(t.llm_responses, pool), ctx.settings)
    return publish.render_articles(t.raw_news, summaries, ctx.settings)


# ------------------------------------------------------------------ the run

# What the choice of an edition needs of an item; article texts stay out of it.
_CHOICE_COLUMNS = ("news_id", "headline_original", "relevance_score", "created_at", "source_name", "source_url",
                   "primary_tag", "embedding")


def choose_edition(ctx: JobContext) -> DataFrame:
    """The day's winners: gate, in-pool dedup, dedup against recent articles, top k.

    The gate comes first: an item below it can neither win nor displace a
    better-scored one, so only the few items above it are compared. Written
    as the ``editions`` snapshot, so every later step reads the decision
    instead of recomputing the similarity joins.
    """
    t, s = ctx.tables, ctx.settings
    gated = dedup.pool_with_vectors(t.raw_news.where(publish.clears_gate(s)), t.item_embeddings)
    pool = ctx.checkpoint(gated.select(*_CHOICE_COLUMNS))
    kept = dedup.dedup_batch_greedy(pool, s, ctx.checkpoint).where(F.col("kept"))
    survivors = pool.join(kept.select("news_id"), "news_id", "left_semi")
    checks = dedup.dedup_check(survivors, t.published_news, s)
    resolved = dedup.resolve_duplicates(checks, t.llm_responses)
    unique = survivors.join(resolved.where(~F.col("is_dup")).select("news_id"), "news_id", "left_semi")
    top = publish.select_top(unique, t.source_tiers, s)
    edition = top.select(
        "news_id",
        F.col("rank").cast("int").alias("rank"),
        "relevance_score",
        "source_url",
        F.col("primary_tag").alias("category"),
        ts(s.as_of).alias("published_at"),
    )
    return ctx.commit("editions", edition)


def _winner_summaries(ctx: JobContext, winners: DataFrame) -> DataFrame:
    """Summary replies of the winners only: the reply table is cut before any JSON work."""
    ids = F.broadcast(winners.select("news_id"))
    return publish.parse_summaries(ctx.tables.llm_responses.join(ids, "news_id", "left_semi"),
                                   ctx.settings)


def _winner_rows(ctx: JobContext, winners: DataFrame) -> DataFrame:
    """published_news rows of the winners.

    Pages, replies and vectors are cut to the winners (at most ``top_k``
    rows, so broadcast) before any extraction or parsing runs.
    """
    t = ctx.tables
    ids = F.broadcast(winners.select("news_id"))
    urls = F.broadcast(winners.select(F.col("source_url").alias("url")).where(F.col("url").isNotNull()))
    pages = extract_page_fields(t.fetched_pages.join(urls, "url", "left_semi"))
    vectors = dedup.latest_vectors(t.item_embeddings.join(ids, "news_id", "left_semi"))
    return publish.build_published_rows(winners, t.raw_news, _winner_summaries(ctx, winners), pages,
                                        vectors, ctx.settings)


def publish_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """The daily run. Returns the edition and writes every table it changes:
    articles (markdown), published_news, raw_news, sitemap_urls and sitemap_log."""
    return run_publish(JobContext(spark, base_dir))


def run_publish(ctx: JobContext) -> DataFrame:
    """The daily run on a job context; the context then holds the new table states."""
    winners = publish_edition(ctx)
    sitemap_plan.sync_on_publish(ctx, ctx.tables.published_news)
    return winners


def publish_edition(ctx: JobContext) -> DataFrame:
    """Chooses the edition, adds its articles and closes the pool; returns the ranked winners.

    A winner whose slug or URL belongs to another article keeps its place in
    the edition but isn't added; it is in the ``publish_rejects`` this run wrote.
    """
    t, s = ctx.tables, ctx.settings
    winners = choose_edition(ctx)
    rows = ctx.checkpoint(_winner_rows(ctx, winners))
    clashes = ctx.commit("publish_rejects", publish.key_clashes(rows, t.published_news))
    accepted = rows.join(clashes.select("news_id"), "news_id", "left_anti")
    summaries = _winner_summaries(ctx, winners)
    articles = publish.render_articles(
        t.raw_news.join(accepted.select("news_id"), "news_id", "left_semi"), summaries, s
    )
    ctx.commit("articles", articles)
    # only the articles of this edition are merged and written
    existing = t.published_news.join(F.broadcast(accepted.select("news_id")), "news_id", "left_semi")
    ctx.commit_changes("published_news", publish.upsert_published(existing, accepted, s))
    close_pool(ctx, accepted)
    return winners


def close_pool(ctx: JobContext, winners: DataFrame) -> DataFrame:
    """Patches raw_news: winners published, every other approved row closed."""
    t = ctx.tables
    closing = ctx.checkpoint(publish.close_unselected(t.raw_news, winners, ctx.settings))
    patch = t.raw_news.join(closing.select("news_id"), "news_id", "left_semi").drop(
        "status", "qa_flags", "updated_at"
    ).join(closing, "news_id")
    ctx.commit_changes("raw_news", patch)
    return closing


def build_published_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """published_news rows of the day's winners."""
    ctx = JobContext(spark, base_dir)
    winners = choose_edition(ctx)
    return _winner_rows(ctx, winners).select(
        "news_id", "headline_final", "slug", "file_path", "category", "image_url", "embedding",
        "publication_status", "published_at",
    )


def upsert_published(spark: SparkSession, base_dir: str) -> DataFrame:
    """published_news after merging the day's rows; written as a new snapshot."""
    ctx = JobContext(spark, base_dir)
    t, s = ctx.tables, ctx.settings
    rows = ctx.checkpoint(_winner_rows(ctx, choose_edition(ctx)))
    clashes = publish.key_clashes(rows, t.published_news)
    ctx.commit("publish_rejects", clashes)
    accepted = rows.join(clashes.select("news_id"), "news_id", "left_anti")
    merged = ctx.commit("published_news", publish.upsert_published(t.published_news, accepted, s))
    return merged.select(
        "news_id", "publication_status", "published_at", "created_at", "expired_at", "updated_at"
    )


def publish_key_clashes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Incoming article rows whose slug or URL belongs to another article."""
    ctx = JobContext(spark, base_dir)
    rows = _winner_rows(ctx, choose_edition(ctx))
    return publish.key_clashes(rows, ctx.tables.published_news)


def close_unselected(spark: SparkSession, base_dir: str) -> DataFrame:
    """The close of the daily run over the approved pool; raw_news is patched."""
    ctx = JobContext(spark, base_dir)
    winners = choose_edition(ctx)
    clashes = publish.key_clashes(_winner_rows(ctx, winners), ctx.tables.published_news)
    return close_pool(ctx, winners.join(clashes.select("news_id"), "news_id", "left_anti"))


# ------------------------------------------------------------------ models


def embed_items(spark: SparkSession, base_dir: str) -> DataFrame:
    """One vector per approved item from the offline hashing embedder."""
    ctx = JobContext(spark, base_dir)
    inputs = publish.embedding_inputs(ctx.tables.raw_news, ctx.settings)
    return models.run_embedder(inputs, models.hashing_embedder(128), ctx.settings)


def adjudicate_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Same-event verdicts for the gray-zone items from the offline adjudicator."""
    ctx = JobContext(spark, base_dir)
    pool = _pool(ctx)
    checks = dedup.dedup_check(pool, ctx.tables.published_news, ctx.settings)
    requests = dedup.adjudication_requests(pool, checks, ctx.settings)
    return models.run_text_model(requests, models.overlap_adjudicator, "dedup", "overlap-standin",
                                 ctx.settings)


def summarize_articles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Editorial summaries of the gated pool from the offline summarizer."""
    ctx = JobContext(spark, base_dir)
    pages = extract_page_fields(ctx.tables.fetched_pages)
    requests = publish.summary_requests(ctx.tables.raw_news, pages, ctx.settings)
    return models.run_text_model(requests, models.lead_summarizer, "resumo", "lead-standin",
                                 ctx.settings)


def find_duplicates_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    """Duplicate candidates by hashed cosine and exact title prefix filtering."""
    ctx = JobContext(spark, base_dir)
    return dedup.find_duplicates_approx(_pool(ctx), ctx.tables.published_news, ctx.settings)


# ---------------------------------------------------------------- reference SQL
# DuckDB statements over the tables registered as views under their names;
# the tests compare each job with the statement of the same name.

TIER_SQL = "coalesce((SELECT max(t.tier) FROM source_tiers t WHERE t.source_name = r.source_name), 0.4)"

APPROVED_QUEUE_SQL = """
SELECT news_id,
       row_number() OVER (ORDER BY relevance_score DESC, created_at, news_id) AS queue_pos,
       relevance_score, created_at
FROM raw_news WHERE status = 'approved'
"""

WITH_SOURCE_TIER_SQL = f"""
SELECT r.news_id, r.source_name, {TIER_SQL} AS tier
FROM raw_news r WHERE r.status = 'approved'
"""

SELECT_TOP_SQL = f"""
WITH g AS (SELECT r.*, {TIER_SQL} AS tier FROM raw_news r
           WHERE r.status = 'approved' AND r.relevance_score >= 80),
k AS (SELECT *, row_number() OVER (ORDER BY relevance_score DESC, tier DESC, created_at, news_id)
                AS rank FROM g)
SELECT news_id, rank, relevance_score, tier FROM k WHERE rank <= 3
"""

DAILY_TOP3_REPLAY_SQL = f"""
WITH g AS (SELECT r.*, {TIER_SQL} AS tier,
                  CAST(timezone('America/Sao_Paulo', r.created_at) AS DATE) AS edition_date
           FROM raw_news r
           WHERE (r.status IN ('approved', 'published') OR starts_with(r.qa_flags, 'rejected_nao_top3'))
             AND r.relevance_score >= 80),
k AS (SELECT *, row_number() OVER (PARTITION BY edition_date
                                   ORDER BY relevance_score DESC, tier DESC, created_at, news_id) AS rank
      FROM g)
SELECT edition_date, rank, news_id, relevance_score FROM k WHERE rank <= 3
"""

EMBEDDING_INPUTS_SQL = """
SELECT news_id,
       trim(regexp_replace(coalesce(headline_original, '') || ' ' || coalesce(left(summary_original, 700), ''),
                           '[\\s\\p{Z}\\x{FEFF}]+', ' ', 'g')) AS input_text
FROM raw_news WHERE status = 'approved'
"""

# The item vector: its row of latest embedded_at; tied rows that differ give none.
ITEM_VECTORS_SQL = """
SELECT news_id, CASE WHEN count(DISTINCT embedding) = 1 AND count(embedding) = count(*)
                     THEN min(embedding) END AS embedding
FROM (SELECT *, max(embedded_at) OVER (PARTITION BY news_id) AS latest FROM item_embeddings)
WHERE embedded_at = latest GROUP BY news_id
"""


def _find_duplicates_sql() -> str:
    return f"""
WITH pool AS (SELECT r.news_id, r.headline_original, v.embedding
              FROM raw_news r LEFT JOIN ({ITEM_VECTORS_SQL}) v USING (news_id)
              WHERE r.status = 'approved'),
cand AS (SELECT * FROM published_news
         WHERE publication_status = 'published' AND embedding IS NOT NULL
           AND published_at >= {AS_OF_SQL} - INTERVAL 5 DAY),
scored AS (SELECT p.news_id, c.news_id AS dup_news_id,
                  {cosine_sql('p.embedding', 'c.embedding')} AS sim,
                  {trigram_sql('p.headline_original', 'c.headline_final')} AS trg,
                  c.headline_final AS cand_headline, c.summary_short AS cand_summary
           FROM pool p, cand c),
q AS (SELECT *, row_number() OVER (PARTITION BY news_id
                                   ORDER BY greatest(coalesce(sim, trg), trg) DESC, dup_news_id) AS rn
      FROM scored WHERE sim >= 0.62 OR trg >= 0.55)
SELECT news_id, dup_news_id, sim AS similaridade, trg AS trgm,
       CASE WHEN sim >= 0.80 OR trg >= 0.55 THEN 'high' ELSE 'gray' END AS zone,
       cand_headline, cand_summary
FROM q WHERE rn = 1
"""


FIND_DUPLICATES_SQL = _find_duplicates_sql()

DEDUP_CHECK_SQL = f"""
SELECT r.news_id, coalesce(f.zone, 'none') AS zone, f.dup_news_id, f.similaridade,
       f.cand_headline, f.cand_summary
FROM raw_news r LEFT JOIN ({FIND_DUPLICATES_SQL}) f USING (news_id)
WHERE r.status = 'approved'
"""

ADJUDICATION_REQUESTS_SQL = f"""
SELECT c.news_id, c.dup_news_id,
       'NOTÍCIA A (candidata a publicar):' || chr(10) || 'TÍTULO: ' || coalesce(r.headline_original, '')
       || chr(10) || 'RESUMO: ' || coalesce(left(r.summary_original, 600), '') || chr(10) || chr(10)
       || 'NOTÍCIA B (já publicada, mais similar):' || chr(10) || 'TÍTULO: ' || coalesce(c.cand_headline, '')
       || chr(10) || 'RESUMO: ' || coalesce(left(c.cand_summary, 600), '') AS request_text
FROM ({DEDUP_CHECK_SQL}) c JOIN raw_news r USING (news_id)
WHERE c.zone = 'gray'
"""


def _verdicts_sql() -> str:
    return f"""
SELECT news_id,
       CASE WHEN is_object AND json_type(body, '$.mesmo_evento') = 'BOOLEAN'
            THEN json_extract(body, '$.mesmo_evento')::BOOLEAN END AS verdict,
       is_object AND coalesce(json_type(body, '$.mesmo_evento') = 'BOOLEAN', true) AS usable
FROM ({LATEST_REPLIES_SQL}) WHERE stage = 'dedup'
"""


VERDICTS_SQL = _verdicts_sql()

RESOLVE_DUPLICATES_SQL = f"""
SELECT c.news_id, c.zone, v.verdict,
       CASE WHEN c.zone = 'high' THEN true WHEN c.zone = 'none' THEN false
            ELSE coalesce(v.verdict, true) END AS is_dup
FROM ({DEDUP_CHECK_SQL}) c LEFT JOIN ({VERDICTS_SQL}) v USING (news_id)
"""
