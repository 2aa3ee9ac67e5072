"""Triage decisions applied continuously as model replies arrive.

The stream keeps the replies in force of every item with Spark's stateful
streaming aggregation: the state store holds, for each stage of triage, the
reply with the highest (attempt, received_at, response_id). In update mode a
micro-batch emits all replies of the items it changed, so ``foreachBatch``
decides these items without reading anything back, and writes the decisions
as the batch's patch. The maximum is associative and idempotent, so any
arrival order, batch split or replay ends with the decisions of the batch
triage over the whole reply table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pressroom.operators import triage
from pressroom.plans.context import JobContext
from pressroom.sources.store import materialize
from pressroom.sources.tables import SCHEMAS, stream_path
from pressroom.streaming import progress
from pressroom.streaming.ingest_stream import ROCKSDB

STAGES = ("triagem", "verifica")

REPLY_COLUMNS = [f.name for f in SCHEMAS["llm_responses"].fields]


def replies_in_force(items: DataFrame) -> DataFrame:
    """One row per reply from the emitted state: a column for each stage of an item."""
    stages = F.explode(F.array(*(F.struct(F.lit(s).alias("stage"), F.col(s).alias("reply")) for s in STAGES)))
    rows = items.select("news_id", stages.alias("s")).where(F.col("s.reply").isNotNull())
    return rows.select("news_id", "s.stage", "s.reply.*").select(*REPLY_COLUMNS)


def latest_decisions(spark: SparkSession, patch_root: str, raw: DataFrame) -> DataFrame:
    """The last decision on every awaiting item; items without any reply go on waiting."""
    items = triage.awaiting(raw)
    patches = progress.all_changes(spark, patch_root)
    if patches is None:
        return triage.undecided(items)
    last = patches.groupBy("news_id").agg(F.max("batch_id").alias("batch_id"))
    decided = patches.join(last, ["news_id", "batch_id"]).drop("batch_id").join(items, "news_id", "left_semi")
    return decided.unionByName(triage.undecided(items.join(last, "news_id", "left_anti")))


def triage_stream(spark: SparkSession, base_dir: str, source: str | None = None,
                  max_files_per_trigger: int = 1000) -> DataFrame:
    """Runs the stream over the available replies; returns the decisions of the awaiting items.

    Progress lives in the shared folder (``pressroom.stream.root`` when set):
    the stream checkpoint with its state store and one patch of decisions per
    micro-batch. A rerun over the same tables folder resumes. A reply answers a
    request about an item, so the item is in raw_news before its replies come.
    """
    ctx = JobContext(spark, base_dir)
    t, s = ctx.tables, ctx.settings
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB)
    root = progress.stream_root(spark, ctx.writer.root, "triage_items", base_dir)
    patch_root = f"{root}/raw_news_patch"

    replies = (
        spark.readStream.schema(SCHEMAS["llm_responses"])
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .parquet(source or stream_path(base_dir, "llm_responses"))
    )
    order = ("attempt", "received_at", "response_id", "model", "response")
    in_force = replies.where(F.col("stage").isin(*STAGES)).groupBy("news_id").agg(
        *(F.max(F.when(F.col("stage") == stage, F.struct(*order))).alias(stage) for stage in STAGES)
    )

    def each(batch: DataFrame, batch_id: int) -> None:
        changed = materialize(replies_in_force(batch))
        items = t.raw_news.join(changed.select("news_id"), "news_id", "left_semi")
        decisions = triage.triage_decisions(items, changed, t.sieve_terms, s)
        progress.write_state(decisions.withColumn("batch_id", F.lit(batch_id).cast("long")), patch_root, batch_id)

    query = (
        in_force.writeStream.outputMode("update")
        .foreachBatch(each)
        .option("checkpointLocation", f"{root}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return latest_decisions(spark, patch_root, t.raw_news)
