"""What same-event verdicts are worth: whether they still apply, and how thresholds would have done."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pressroom.functions.replies import is_usable, field_value, parse_reply, parsed_replies
from pressroom.functions.similarity import as_double_vector, trigram_set, vector_norm
from pressroom.operators.dedup import latest_vectors
from pressroom.operators.pairs import pair_sim, pair_trg
from pressroom.operators.sizing import restrict_to

# Thresholds in hundredths.
SIM_GRID = range(50, 100, 5)
TRG_GRID = range(30, 80, 5)


def stale_verdicts(checks: DataFrame, responses: DataFrame, questions: DataFrame) -> DataFrame:
    """Gray items whose verdict is about another article than the one they resemble most now.

    ``checks`` is :func:`pressroom.operators.dedup.dedup_check` output. A
    verdict whose question is not recorded counts as stale, too.
    """
    gray = checks.where(F.col("zone") == "gray").select("news_id", "dup_news_id")
    verdicts = parsed_replies(restrict_to(responses, gray), "dedup").where(F.col("mesmo_evento").isNotNull())
    judged = questions.select("response_id", F.col("dup_news_id").alias("judged_news_id"))
    found = (
        gray.join(verdicts.select("news_id", "response_id", F.col("mesmo_evento").alias("verdict")), "news_id")
        .join(judged, "response_id", "left")
        .where(~F.col("judged_news_id").eqNullSafe(F.col("dup_news_id")))
    )
    return found.select("news_id", "response_id", "verdict", "judged_news_id", "dup_news_id")


def judged_pairs(questions: DataFrame, responses: DataFrame, raw: DataFrame, item_embeddings: DataFrame,
                 published: DataFrame) -> DataFrame:
    """Pairs of item and article with a usable verdict (``label``), and their scores.

    A pair judged repeatedly has the label of its latest reply. The cosine is
    null without two fitting vectors; a null headline has a trigram score of 0.
    """
    reply = responses.where(F.col("stage") == "dedup").select("response_id", "received_at", parse_reply(F.col("response")).alias("v"))
    label = F.when(is_usable(F.col("v"), "dedup"), field_value(F.col("v"), "mesmo_evento", "boolean"))
    latest = (
        questions.where(F.col("dup_news_id").isNotNull())
        .join(reply.select("response_id", "received_at", label.alias("label")).where(F.col("label").isNotNull()), "response_id")
        .groupBy("news_id", "dup_news_id")
        .agg(F.max(F.struct("received_at", "response_id", "label")).alias("last"))
        .select("news_id", "dup_news_id", "last.label")
    )
    items = restrict_to(raw.select("news_id", "headline_original"), latest).join(
        latest_vectors(restrict_to(item_embeddings, latest)), "news_id", "left"
    )
    left = items.select("news_id", *_side("l", "embedding", "headline_original"))
    right = published.select(F.col("news_id").alias("dup_news_id"), *_side("r", "embedding", "headline_final"))
    return latest.join(left, "news_id").join(right, "dup_news_id").select(
        "news_id", "dup_news_id", "label", pair_sim().alias("sim"), pair_trg().alias("trg")
    )


def _side(prefix: str, vector: str, headline: str) -> list:
    return [
        as_double_vector(F.col(vector)).alias(f"{prefix}_vec"),
        vector_norm(F.col(vector)).alias(f"{prefix}_norm"),
        trigram_set(F.col(headline)).alias(f"{prefix}_tri"),
    ]


def threshold_sweep(judged: DataFrame) -> DataFrame:
    """How many judged pairs each combination of thresholds gets right.

    The pairs are read once: each falls into a cell by the thresholds that it
    reaches, and a combination's misses are the sum of the cells below it. The
    cells number at most 242, however many pairs there are.
    """

    def reached(score: str, grid: range):
        return sum((F.coalesce(F.col(score) >= t / 100, F.lit(False)).cast("int") for t in grid), F.lit(0))

    cells = judged.select("label", reached("sim", SIM_GRID).alias("s"), reached("trg", TRG_GRID).alias("t"))
    cells = cells.groupBy("label", "s", "t").agg(F.count("*").alias("n"))

    def steps(first, grid: range):
        """Places in the grid from ``first`` on; none for a score that reaches every threshold."""
        return F.explode(F.filter(F.sequence(F.lit(0), F.lit(len(grid) - 1)), lambda i: i >= first))

    unflagged = (
        cells.withColumn("i", steps(F.col("s"), SIM_GRID))
        .withColumn("j", steps(F.col("t"), TRG_GRID))
        .groupBy("i", "j")
        .agg(F.sum(F.when(F.col("label"), F.col("n"))).alias("missed"), F.sum(F.when(~F.col("label"), F.col("n"))).alias("passed"))
    )
    total = cells.agg(F.sum(F.when(F.col("label"), F.col("n"))).alias("same"), F.sum(F.when(~F.col("label"), F.col("n"))).alias("other"))
    grid = judged.sparkSession.range(len(SIM_GRID) * len(TRG_GRID)).selectExpr(
        f"cast(id div {len(TRG_GRID)} as int) AS i", f"cast(id % {len(TRG_GRID)} as int) AS j"
    )
    zero = F.lit(0).cast("long")
    # one row of totals
    counts = grid.join(unflagged, ["i", "j"], "left").join(F.broadcast(total)).select(
        (F.lit(SIM_GRID.start) + F.col("i") * SIM_GRID.step).alias("sim_high"),
        (F.lit(TRG_GRID.start) + F.col("j") * TRG_GRID.step).alias("trgm_high"),
        (F.coalesce("same", zero) - F.coalesce("missed", zero)).alias("caught"),
        F.coalesce("missed", zero).alias("missed"),
        (F.coalesce("other", zero) - F.coalesce("passed", zero)).alias("wrong"),
    )
    return counts.select(
        *((F.col(c) / F.lit(100)).cast("decimal(3,2)").alias(c) for c in ("sim_high", "trgm_high")),
        "caught",
        "missed",
        "wrong",
        F.try_divide(F.col("caught"), F.col("caught") + F.col("wrong")).alias("precision"),
        F.try_divide(F.col("caught"), F.col("caught") + F.col("missed")).alias("recall"),
    )
