"""Health and calibration reports over the curation tables."""

from __future__ import annotations

import math
from bisect import bisect_right
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pressroom.config import REPLY_FIELDS, REPLY_KEY_FIELD, Settings
from pressroom.functions.replies import (
    field_type_ok,
    has_decision,
    latest_replies,
    parse_reply,
    parsed_replies,
)
from pressroom.functions.times import ts
from pressroom.operators.pairs import all_pairs, pair_side
from pressroom.operators.ranking import side_by_side
from pressroom.operators.sizing import restrict_to


def status_counts(raw: DataFrame) -> DataFrame:
    return raw.groupBy("status").agg(F.count(F.lit(1)).alias("n")).orderBy(F.col("n").desc())


def status_coherence(raw: DataFrame) -> DataFrame:
    return raw.groupBy("status", "_segue").agg(F.count(F.lit(1)).alias("n")).orderBy("status")


def score_summary(raw: DataFrame) -> DataFrame:
    approved = F.col("status") == "approved"
    score = F.when(approved, F.col("relevance_score"))
    return raw.agg(
        F.count_if(approved).alias("aprovadas"),
        F.round(F.avg(score), 1).cast("decimal(5,1)").alias("score_medio"),
        F.max(score).alias("score_max"),
        F.min(score).alias("score_min"),
    )


def embedding_coverage(published: DataFrame) -> DataFrame:
    return published.agg(
        F.count(F.lit(1)).alias("total"), F.count("embedding").alias("com_emb")
    )


def review_queue(raw: DataFrame, settings: Settings) -> DataFrame:
    """Newest rows flagged for review; a distributed top-k."""
    flagged = raw.where(F.col("qa_flags").contains("REVISAR"))
    order = [F.col("created_at").desc(), F.col("news_id").asc()]
    top = flagged.orderBy(*order).limit(settings.review_limit)
    # at most review_limit rows remain, so one window numbers them
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))
    return ranked.select(
        F.col("rank").cast("int").alias("rank"),
        "news_id", "created_at", "source_name", "headline_original", "qa_flags",
    )


def calibration_window(published: DataFrame, settings: Settings) -> DataFrame:
    since = ts(settings.days_before(settings.calibration_window_days))
    return published.where(F.col("published_at") >= since)


def recent_pairs(published: DataFrame, settings: Settings) -> DataFrame:
    """Every pair of articles published in the calibration window, scored.

    The result is quadratic in the window by definition; the window is
    bounded by the publication rate.
    """
    side = pair_side(calibration_window(published, settings), "p", "news_id", "embedding",
                     "headline_final")
    return all_pairs(side)


# Bins for each unit of a score.
SCORE_BINS = 10_000


def exact_distribution(scores: DataFrame, col: str, fractions: dict[str, float]) -> DataFrame:
    """Mean (``media``), maximum (``maximo``) and exact interpolating percentiles of scores from -1 to 1.

    One pass counts the scores of each bin; a second one counts equal scores in
    the few bins that hold a percentile. Scores are neither stored nor sorted
    as a whole, and a score that very many rows have is one row here. The bins,
    at most two for each unit of ``SCORE_BINS``, are read back. One row, nulls
    when there are no scores.
    """
    v = scores.select(F.col(col).alias("v")).where(F.col("v").isNotNull())
    v = v.withColumn("bin", F.floor(F.col("v") * SCORE_BINS))
    bins = v.groupBy("bin").agg(
        F.count(F.lit(1)).alias("n"), F.sum("v").alias("total"), F.max("v").alias("top")
    ).orderBy("bin").collect()
    row: dict[str, float | None] = dict.fromkeys(("media", "maximo", *fractions))
    if bins:
        ends = list(accumulate(r.n for r in bins))
        ranks = {name: (ends[-1] - 1) * p for name, p in fractions.items()}
        wanted = {place for rank in ranks.values() for place in (math.floor(rank), math.ceil(rank))}
        held = [(bins[i].bin, place - (ends[i] - bins[i].n), place)
                for place in sorted(wanted) for i in (bisect_right(ends, place),)]
        places = v.sparkSession.createDataFrame(held, "bin long, nth long, place long")
        counts = v.where(F.col("bin").isin(sorted({h[0] for h in held}))).groupBy("bin", "v").agg(
            F.count(F.lit(1)).alias("n")
        ).withColumn("upto", F.sum("n").over(Window.partitionBy("bin").orderBy("v")))
        found = counts.join(F.broadcast(places), "bin").where("nth >= upto - n AND nth < upto")
        at = {r.place: r.v for r in found.select("place", "v").collect()}
        row |= {"media": sum(r.total for r in bins) / ends[-1], "maximo": bins[-1].top}
        for name, rank in ranks.items():
            low, high = at[math.floor(rank)], at[math.ceil(rank)]
            row[name] = low + (high - low) * (rank - math.floor(rank))
    return v.sparkSession.createDataFrame([tuple(row.values())], ", ".join(f"{c} double" for c in row))


def round3(c: Column) -> Column:
    """Three decimals, half away from zero."""
    return F.round(c.cast("decimal(38,18)"), 3).cast("double")


def cosine_distribution(published: DataFrame, settings: Settings) -> DataFrame:
    row = exact_distribution(recent_pairs(published, settings), "sim",
                             {"p50": 0.5, "p90": 0.9, "p95": 0.95, "p99": 0.99})
    return row.select(*[round3(F.col(c)).alias(c) for c in ("media", "p50", "p90", "p95", "p99", "maximo")])


def trigram_distribution(published: DataFrame, settings: Settings) -> DataFrame:
    row = exact_distribution(recent_pairs(published, settings), "trg", {"p90": 0.9, "p99": 0.99})
    return row.select(*[round3(F.col(c)).alias(c) for c in ("p90", "p99", "maximo")])


# Rank error of the mergeable quantile sketch: 1 / accuracy of the pair count.
SKETCH_ACCURACY = 20_000


def cosine_distribution_approx(published: DataFrame, settings: Settings) -> DataFrame:
    """Mean, maximum and percentiles over all pairs of the window, without storing or sorting them.

    Percentiles come from a mergeable quantile sketch (rank error 1/20,000).
    """
    pct = F.percentile_approx("sim", [0.5, 0.9, 0.95, 0.99], SKETCH_ACCURACY)
    agg = recent_pairs(published, settings).agg(
        F.avg("sim").alias("media"), pct.alias("q"), F.max("sim").alias("maximo")
    )
    return agg.select(
        "media",
        F.col("q")[0].alias("p50"),
        F.col("q")[1].alias("p90"),
        F.col("q")[2].alias("p95"),
        F.col("q")[3].alias("p99"),
        "maximo",
    )


def trigram_distribution_approx(published: DataFrame, settings: Settings) -> DataFrame:
    """As :func:`cosine_distribution_approx`, for the headline trigram scores."""
    pct = F.percentile_approx("trg", [0.9, 0.99], SKETCH_ACCURACY)
    agg = recent_pairs(published, settings).agg(pct.alias("q"), F.max("trg").alias("maximo"))
    return agg.select(F.col("q")[0].alias("p90"), F.col("q")[1].alias("p99"), "maximo")


def score_known_pairs(found: DataFrame, responses: DataFrame) -> DataFrame:
    """Items and their matched article labelled by a usable same-event verdict.

    ``found`` is :func:`pressroom.operators.dedup.find_duplicates` output,
    which already carries the exact cosine and trigram score of each pair.
    """
    verdicts = parsed_replies(restrict_to(responses, found), "dedup").where(F.col("usable")).select(
        "news_id", F.col("mesmo_evento").alias("label")
    )
    return found.join(verdicts, "news_id").select(
        "news_id", "dup_news_id", "label",
        F.col("similaridade").alias("sim"), F.col("trgm").alias("trg"),
    )


def threshold_bounds(known: DataFrame, cosines: DataFrame, trigrams: DataFrame) -> DataFrame:
    """The calibration rule as numbers: where sim_high, sim_low and trgm_high should lie."""
    dup = known.where(F.col("label") & F.col("sim").isNotNull()).agg(
        F.avg("sim").alias("dup_cos")
    )
    row = side_by_side(dup, cosines.select("p90", "p99"), trigrams.select(F.col("p99").alias("t99")))
    consistent = F.when(
        F.col("p90").isNotNull() & F.col("p99").isNotNull() & F.col("dup_cos").isNotNull(),
        (F.col("p90") < F.col("p99")) & (F.col("p99") < F.col("dup_cos")),
    )
    return row.select(
        F.col("p99").alias("sim_high_min"),
        F.col("dup_cos").alias("sim_high_max"),
        F.col("p90").alias("sim_low_min"),
        F.col("dup_cos").alias("sim_low_max"),
        F.col("t99").alias("trgm_high_min"),
        consistent.alias("consistent"),
    )


def sieve_rejection_rate(raw: DataFrame) -> DataFrame:
    """Share of decided items the keyword sieve rejected, per source."""
    decided = raw.where(F.col("status") != "pending")
    agg = decided.groupBy("source_name").agg(
        F.count(F.lit(1)).alias("decided"),
        F.count_if(F.col("qa_flags").startswith("rejected_keyword")).alias("keyword"),
    )
    return agg.withColumn("rate", F.col("keyword") / F.col("decided"))


def feed_yield(fetches: DataFrame, raw: DataFrame) -> DataFrame:
    """Per source: documents fetched and unreadable, items, links and links new to raw_news.

    Tells which feeds keep sending the same items and which send broken
    documents. Link counts are distinct per source.
    """
    from pressroom.sources.feeds import parse_documents, read_feed_items

    docs = parse_documents(fetches).groupBy("source_name").agg(
        F.count(F.lit(1)).alias("fetches"),
        F.count_if(F.col("reason").isNotNull()).alias("unreadable"),
    )
    items = read_feed_items(fetches).where(F.col("link").isNotNull() & (F.col("link") != ""))
    known = raw.select(F.col("source_url").alias("link"), F.lit(True).alias("_known")).where(
        F.col("link").isNotNull()
    ).distinct()
    links = items.select("source_name", "link").distinct().join(known, "link", "left")
    per_source = items.groupBy("source_name").agg(F.count(F.lit(1)).alias("items"))
    per_link = links.groupBy("source_name").agg(
        F.count(F.lit(1)).alias("links"),
        F.count_if(F.col("_known").isNull()).alias("new_links"),
    )
    out = docs.join(per_source, "source_name", "left").join(per_link, "source_name", "left")
    return out.select(
        "source_name",
        "fetches",
        "unreadable",
        F.coalesce(F.col("items"), F.lit(0)).alias("items"),
        F.coalesce(F.col("links"), F.lit(0)).alias("links"),
        F.coalesce(F.col("new_links"), F.lit(0)).alias("new_links"),
        F.try_divide(F.col("new_links"), F.col("links")).alias("new_share"),
    )


def link_credit(fetches: DataFrame, raw: DataFrame) -> DataFrame:
    """How links count when several feeds carry them, per source.

    ``links`` and ``new_links`` count a link once for every source that carries
    it, so they add up to more than there are. ``only_here`` are the links of
    no other source. ``first_links`` and ``first_new_links`` count a link once
    overall, for the source whose document was fetched first (then the lowest
    fetch id, as ingest does), so their sums are the distinct links.
    """
    from pressroom.sources.feeds import read_feed_items

    items = read_feed_items(fetches).where(F.col("link").isNotNull() & (F.col("link") != ""))
    carried = items.groupBy("link", "source_name").agg(F.min(F.struct("fetched_at", "fetch_id")).alias("at"))
    first = carried.groupBy("link").agg(
        F.min(F.struct("at", "source_name")).alias("first"), F.count(F.lit(1)).alias("sources")
    )
    known = raw.select(F.col("source_url").alias("link"), F.lit(False).alias("is_new")).where(F.col("link").isNotNull())
    links = carried.join(first, "link").join(known.distinct(), "link", "left")
    is_new, is_first = F.col("is_new").isNull(), F.col("first.source_name") == F.col("source_name")
    return links.groupBy("source_name").agg(
        F.count(F.lit(1)).alias("links"),
        F.count_if(is_new).alias("new_links"),
        F.count_if(F.col("sources") == 1).alias("only_here"),
        F.count_if(is_first).alias("first_links"),
        F.count_if(is_first & is_new).alias("first_new_links"),
    )


def edition_mix(published: DataFrame, settings: Settings) -> DataFrame:
    """Articles published per week (São Paulo calendar) and category, with the week's share."""
    from pressroom.functions.times import local_date

    dated = published.withColumn(
        "week", F.date_trunc("week", local_date(F.col("published_at"), settings.edition_zone)).cast("date")
    )
    counts = dated.groupBy("week", "category").agg(F.count(F.lit(1)).alias("articles"))
    totals = counts.groupBy("week").agg(F.sum("articles").alias("_week_total"))
    return counts.join(totals, "week").select(
        "week", "category", "articles", (F.col("articles") / F.col("_week_total")).alias("share")
    )


def model_reply_errors(responses: DataFrame) -> DataFrame:
    """Per stage: items, usable and unusable replies in force, and retried items.

    A reply is usable here when it holds the field that its stage decides on.
    """
    out = None
    for stage, key in REPLY_KEY_FIELD.items():
        latest = latest_replies(responses, (stage,))
        v = parse_reply(F.col("response"))
        kind = dict(REPLY_FIELDS[stage])[key]
        usable = has_decision(v, stage) & field_type_ok(v, key, kind.rstrip("?"), required=True)
        agg = latest.agg(
            F.count(F.lit(1)).alias("items"),
            F.count_if(usable).alias("usable"),
            F.count_if(F.col("n_replies") > 1).alias("retried"),
        ).select(
            F.lit(stage).alias("stage"),
            "items",
            "usable",
            (F.col("items") - F.col("usable")).alias("unusable"),
            "retried",
        )
        out = agg if out is None else out.unionByName(agg)
    return out.where(F.col("items") > 0)
