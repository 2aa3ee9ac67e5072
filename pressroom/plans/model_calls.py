"""The model calls of the day: what has to be asked, and what is answered already."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pressroom.operators import dedup, ledger, publish, triage
from pressroom.plans.context import JobContext
from pressroom.sources.pages import extract_pages


def all_requests(ctx: JobContext) -> DataFrame:
    """stage, news_id, dup_news_id and request_text of everything the models are asked."""
    t, s = ctx.tables, ctx.settings
    pool = dedup.pool_with_vectors(t.raw_news, t.item_embeddings)
    stages = {
        "triagem": triage.triage_requests(t.raw_news, s),
        "verifica": triage.verify_requests(t.raw_news, t.llm_responses, s),
        "dedup": dedup.adjudication_requests(pool, dedup.dedup_check(pool, t.published_news, s), s),
        "resumo": publish.summary_requests(t.raw_news, extract_pages(t.fetched_pages), s),
    }
    out = None
    for stage, requests in stages.items():
        article = F.col("dup_news_id") if "dup_news_id" in requests.columns else F.lit(None).cast("string")
        rows = requests.select(F.lit(stage).alias("stage"), "news_id", article.alias("dup_news_id"), "request_text")
        out = rows if out is None else out.unionByName(rows)
    return out


def model_call_ledger(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every distinct model call with the reply that serves it; written as the model_calls table."""
    ctx = JobContext(spark, base_dir)
    t = ctx.tables
    return ctx.commit("model_calls", ledger.call_ledger(all_requests(ctx), t.llm_responses, t.dedup_questions))
