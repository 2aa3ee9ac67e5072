"""A ledger of model calls: equal requests are one call, and a call with a reply is never made again."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pressroom.config import REPLY_FIELDS, REPLY_KEY_FIELD
from pressroom.functions.replies import field_type_ok, has_decision, latest_replies, parse_reply

# From request texts and their hashes to replies. The hash is the key under which a provider can tell a repeated call.
KeyedModel = Callable[[pd.Series, pd.Series], pd.Series]

ANSWERS = "stage string, request_hash string, response string"


def with_hash(requests: DataFrame) -> DataFrame:
    return requests.withColumn("request_hash", F.sha2(F.encode("request_text", "UTF-8"), 256))


def usable_replies(responses: DataFrame) -> DataFrame:
    """The replies in force that hold the field their stage decides on, with the time they came."""
    out = None
    for stage, key in REPLY_KEY_FIELD.items():
        v = parse_reply(F.col("response"))
        kind = dict(REPLY_FIELDS[stage])[key].rstrip("?")
        good = latest_replies(responses, (stage,)).where(has_decision(v, stage) & field_type_ok(v, key, kind, required=True))
        out = good if out is None else out.unionByName(good)
    return out.select("news_id", "stage", "response_id", "received_at")


def call_ledger(requests: DataFrame, responses: DataFrame, questions: DataFrame) -> DataFrame:
    """One row per distinct request of a stage, with the reply that serves all items that need it.

    ``requests`` has stage, news_id, dup_news_id (the article a same-event
    question is about, else null) and request_text. A same-event reply serves
    only the article it judged. ``ask`` is true where no reply serves.
    """
    calls = with_hash(requests).select("stage", "request_hash", "news_id", "dup_news_id")
    judged = questions.select("response_id", F.col("dup_news_id").alias("judged"))
    replies = usable_replies(responses).join(judged, "response_id", "left")
    fits = (F.col("stage") != "dedup") | F.col("judged").eqNullSafe(F.col("dup_news_id"))
    served = calls.join(replies, ["stage", "news_id"], "left")
    best = F.max(F.when(fits & F.col("response_id").isNotNull(), F.struct("received_at", "response_id")))
    return (
        served.groupBy("stage", "request_hash")
        .agg(F.count("*").alias("items"), best.alias("best"))
        .select("stage", "request_hash", "items", F.col("best.response_id").alias("response_id"), F.col("best").isNull().alias("ask"))
    )


def ask_open_calls(ledger: DataFrame, requests: DataFrame, answers: DataFrame | None, models: dict[str, KeyedModel]) -> DataFrame:
    """The replies to open calls that ``answers`` doesn't hold yet, each asked once.

    The caller adds them to ``answers``, so a rerun finds nothing to ask. A
    retried task repeats its calls under the same hashes, by which the model's
    provider returns what it has already answered.
    """
    texts = with_hash(requests).groupBy("stage", "request_hash").agg(F.any_value("request_text").alias("request_text"))
    todo = texts.join(ledger.where("ask"), ["stage", "request_hash"], "left_semi").where(F.col("stage").isin(*models))
    if answers is not None:
        todo = todo.join(answers, ["stage", "request_hash"], "left_anti")

    def ask(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            for stage, calls in part.groupby("stage"):
                replies = models[stage](calls["request_text"], calls["request_hash"])
                yield calls[["stage", "request_hash"]].assign(response=replies.to_numpy())

    return todo.select("stage", "request_hash", "request_text").mapInPandas(ask, ANSWERS)
