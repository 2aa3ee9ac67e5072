"""Duplicate detection: in the approved pool and against recently published articles.

Three layers keep one story from being published twice:

1. exact links (see :mod:`pressroom.operators.ingest`);
2. inside the day's pool, an item matching a better-scored one is dropped
   (:func:`dedup_batch_greedy` or :func:`dedup_batch_dominated`);
3. each item is compared with the articles published in the last days
   (:func:`find_duplicates`); a 'high' match is a duplicate, a 'gray' one is
   settled by a model verdict (:func:`resolve_duplicates`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pressroom.config import Settings
from pressroom.functions.replies import parsed_replies
from pressroom.functions.text import first_chars
from pressroom.functions.times import ts
from pressroom.operators.pairs import best_pairs, pair_side
from pressroom.operators.sizing import restrict_to
from pressroom.operators.stories import alike_keys, first_match, places, title_key, vector_key
from pressroom.operators.walk import first_come, in_order
from pressroom.sources.store import materialize


def approved_pool(raw: DataFrame) -> DataFrame:
    return raw.where(F.col("status") == "approved")


def latest_vectors(item_embeddings: DataFrame) -> DataFrame:
    """One vector per news_id: its row of latest embedded_at.

    When the latest rows disagree (or one of them is null) the item has no
    vector. Exact repeated rows agree and count once.
    """
    # two grouped steps, both combined before their shuffle, so an item with
    # many embedding rows never sends them all to one task
    per_time = item_embeddings.groupBy("news_id", "embedded_at").agg(
        F.min("embedding").alias("lo"),
        F.max("embedding").alias("hi"),
        F.count("embedding").alias("n_vec"),
        F.count(F.lit(1)).alias("n"),
    )
    latest = per_time.groupBy("news_id").agg(
        F.max(F.struct("embedded_at", "lo", "hi", "n_vec", "n")).alias("t")
    )
    same = (F.col("t.lo") == F.col("t.hi")) & (F.col("t.n_vec") == F.col("t.n"))
    return latest.select("news_id", F.when(same, F.col("t.lo")).alias("embedding"))


def pool_with_vectors(raw: DataFrame, item_embeddings: DataFrame) -> DataFrame:
    """Approved items with their vector (null when none)."""
    return approved_pool(raw).join(latest_vectors(item_embeddings), "news_id", "left")


def recent_candidates(published: DataFrame, settings: Settings) -> DataFrame:
    """Published articles that can be matched: live, with a vector, inside the window.

    The window bound is inclusive and a literal, so it reaches the parquet scan.
    """
    since = ts(settings.days_before(settings.dedup_window_days))
    return published.where(
        (F.col("publication_status") == "published")
        & F.col("embedding").isNotNull()
        & (F.col("published_at") >= since)
    )


def find_duplicates(pool: DataFrame, published: DataFrame, settings: Settings) -> DataFrame:
    """Best matching recent article per item and its zone.

    Pairs qualify with ``sim >= sim_low or trg >= trgm_high``; the zone is
    'high' with ``sim >= sim_high or trg >= trgm_high``, else 'gray'. The
    winner has the largest ``greatest(sim, trg)`` (a null cosine counts as
    the trigram score), not the strongest zone; ties go to the lowest id.
    """
    return _winners(pool, recent_candidates(published, settings), settings, best_pairs)


def _winners(pool: DataFrame, cands: DataFrame, settings: Settings, search) -> DataFrame:
    """Best qualifying pair per item with its zone and the candidate's texts.

    Items with the same headline and vector have the same winner, and of such
    articles the lowest id wins, so ``search`` meets each of them once.
    """
    story = F.concat(*(F.coalesce(k, F.lit("-")) for k in (title_key(F.col("headline_original")), vector_key(F.col("embedding")))))
    items = materialize(pool.select("news_id", "headline_original", "embedding", story.alias("story")))
    stories = items.groupBy("story", "headline_original", "embedding").agg(F.count("*").alias("items"))
    articles = cands.groupBy("headline_final", "embedding").agg(F.min("news_id").alias("news_id"))
    pairs = search(
        pair_side(stories, "l", "story", "embedding", "headline_original"),
        pair_side(articles, "r", "news_id", "embedding", "headline_final"),
        settings, settings.sim_low, settings.trgm_high,
    )
    best = pairs.groupBy(F.col("l_id").alias("story")).agg(
        F.min(
            F.struct(
                (-F.greatest("sim", "trg")).alias("neg_best"),
                F.col("r_id"),
                F.col("sim"),
                F.col("trg"),
            )
        ).alias("w")
    )
    best = items.select("news_id", "story").join(best, "story").groupBy("news_id").agg(F.min("w").alias("w"))
    zone = F.when(
        (F.col("w.sim") >= settings.sim_high) | (F.col("w.trg") >= settings.trgm_high), "high"
    ).otherwise("gray")
    winners = best.select(
        "news_id",
        F.col("w.r_id").alias("dup_news_id"),
        F.col("w.sim").alias("similaridade"),
        F.col("w.trg").alias("trgm"),
        zone.alias("zone"),
    )
    texts = cands.select(
        F.col("news_id").alias("dup_news_id"),
        F.col("headline_final").alias("cand_headline"),
        F.col("summary_short").alias("cand_summary"),
    )
    return winners.join(texts, "dup_news_id", "left").select(
        "news_id", "dup_news_id", "similaridade", "trgm", "zone", "cand_headline", "cand_summary"
    )


def dedup_check(pool: DataFrame, published: DataFrame, settings: Settings) -> DataFrame:
    """Every pool item with its zone; 'none' and nulls when nothing matches."""
    found = find_duplicates(pool, published, settings)
    return pool.select("news_id").join(found, "news_id", "left").select(
        "news_id",
        F.coalesce(F.col("zone"), F.lit("none")).alias("zone"),
        "dup_news_id",
        "similaridade",
        "cand_headline",
        "cand_summary",
    )


def adjudication_requests(pool: DataFrame, checks: DataFrame, settings: Settings) -> DataFrame:
    """The same-event question for each gray item and its closest article."""
    n = settings.adjudication_chars
    gray = checks.where(F.col("zone") == "gray").join(
        pool.select("news_id", "headline_original", "summary_original"), "news_id"
    )

    def blank(c):
        return F.coalesce(c, F.lit(""))

    text = F.concat(
        F.lit("NOTÍCIA A (candidata a publicar):\nTÍTULO: "),
        blank(F.col("headline_original")),
        F.lit("\nRESUMO: "),
        blank(first_chars(F.col("summary_original"), n)),
        F.lit("\n\nNOTÍCIA B (já publicada, mais similar):\nTÍTULO: "),
        blank(F.col("cand_headline")),
        F.lit("\nRESUMO: "),
        blank(first_chars(F.col("cand_summary"), n)),
    )
    return gray.select("news_id", "dup_news_id", text.alias("request_text"))


def resolve_duplicates(checks: DataFrame, responses: DataFrame) -> DataFrame:
    """'high' is a duplicate, 'none' is not, 'gray' follows the verdict.

    A missing or unusable verdict counts as a duplicate: it is safer to skip
    a story than to publish it twice.
    """
    verdicts = parsed_replies(restrict_to(responses, checks), "dedup").select(
        "news_id", F.col("mesmo_evento").alias("verdict")
    )
    joined = checks.select("news_id", "zone").join(verdicts, "news_id", "left")
    is_dup = (
        F.when(F.col("zone") == "high", True)
        .when(F.col("zone") == "none", False)
        .otherwise(F.coalesce(F.col("verdict"), F.lit(True)))
    )
    return joined.select("news_id", "zone", "verdict", is_dup.alias("is_dup"))


# ---------------------------------------------------------------- in-batch


def _places_in_pool(pool: DataFrame) -> DataFrame:
    """Where the pool's items stand, in its order: best score first, then oldest, then lowest id."""
    order = F.struct((-F.col("relevance_score")).alias("neg_score"), "created_at", "news_id")
    return places(pool, "headline_original", order)


def _with_verdict(pool: DataFrame, joined: DataFrame) -> DataFrame:
    return pool.select("news_id").join(joined, "news_id", "left").select(
        "news_id", F.col("joined").isNull().alias("kept"), F.col("joined").alias("dropped_for")
    )


def dedup_batch_dominated(pool: DataFrame, settings: Settings) -> DataFrame:
    """An item is dropped when it matches any better item, kept or not.

    Items match when ``cosine >= sim_high`` or the headline trigram similarity
    is ``>= trgm_high``; ``dropped_for`` is the best item it matches.
    """
    pool = materialize(pool.select("news_id", "relevance_score", "created_at", "headline_original", "embedding"))
    alike = alike_keys(pool, "headline_original", settings)
    return _with_verdict(pool, first_match(_places_in_pool(pool), alike))


def dedup_batch_greedy(pool: DataFrame, settings: Settings, checkpoint=materialize) -> DataFrame:
    """Walking the pool best first, an item is kept unless it matches a kept item.

    Items match as in :func:`dedup_batch_dominated`; ``dropped_for`` is the
    best kept item it matches.
    """
    pool = materialize(pool.select("news_id", "relevance_score", "created_at", "headline_original", "embedding"))
    items = in_order(pool, "headline_original", [-F.col("relevance_score"), F.col("created_at"), F.col("news_id")], checkpoint=checkpoint)
    return _with_verdict(pool, first_come(items, settings, checkpoint=checkpoint))


def find_duplicates_approx(pool: DataFrame, published: DataFrame, settings: Settings) -> DataFrame:
    """As :func:`find_duplicates`, with hashed cosine candidates instead of all pairs.

    Title matches are never missed (exact prefix filter); every returned
    pair is scored exactly.
    """
    from pressroom.operators.approx import approx_similar_pairs

    return _winners(pool, recent_candidates(published, settings), settings, approx_similar_pairs)
