"""The ledger of model calls against plain grouping, and calls that are made once."""

from __future__ import annotations

import hashlib
from collections import defaultdict

import pandas as pd
import pytest

from pressroom.config import REPLY_KEY_FIELD
from pressroom.operators.ledger import ask_open_calls, call_ledger
from pressroom.plans import model_calls
from pressroom.plans.context import JobContext
from tests import pyref


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_ledger_equals_plain_grouping(spark, data_root, folder):
    ctx = JobContext(spark, str(data_root / folder))
    replies = pyref.latest([r.asDict() for r in ctx.tables.llm_responses.collect()])
    judged = {r.response_id: r.dup_news_id for r in ctx.tables.dedup_questions.collect()}
    calls = defaultdict(list)
    for r in model_calls.all_requests(ctx).collect():
        calls[r.stage, hashlib.sha256(r.request_text.encode()).hexdigest()].append(r)
    want = set()
    for (stage, digest), items in calls.items():
        serving = []
        for item in items:
            reply = replies.get((item.news_id, stage))
            if not reply:
                continue
            key = REPLY_KEY_FIELD[stage]
            _, value = pyref.parse_reply(reply["response"], ((key, "string" if stage == "resumo" else "boolean"),))
            fits = value.get(key) is not None
            if fits and (stage != "dedup" or judged.get(reply["response_id"]) == item.dup_news_id):
                serving.append((reply["received_at"], reply["response_id"]))
        best = max(serving)[1] if serving else None
        want.add((stage, digest, len(items), best, best is None))
    got = model_calls.model_call_ledger(spark, str(data_root / folder)).collect()
    assert len(got) == len(want) and set(map(tuple, got)) == want


def test_every_open_call_is_made_once(spark, tmp_path):
    # made-up requests: two items share a text, one has a reply, one differs in case only
    requests = spark.createDataFrame(
        [("triagem", "a", None, "same"), ("triagem", "b", None, "same"), ("triagem", "c", None, "Same"), ("triagem", "d", None, "known"),
         ("resumo", "a", None, "same"), ("dedup", "e", "p2", "pair"), ("dedup", "f", "p1", "other pair")],
        "stage string, news_id string, dup_news_id string, request_text string",
    ).repartition(3)
    responses = spark.createDataFrame(
        [(1, "d", "triagem", 1, 5, '{"relevante": true}'), (2, "e", "dedup", 1, 5, '{"mesmo_evento": true}'),
         (3, "f", "dedup", 1, 5, '{"mesmo_evento": true}'), (4, "c", "triagem", 1, 5, '{"relevante": "true"}')],
        "response_id long, news_id string, stage string, attempt int, received_at int, response string",
    )
    questions = spark.createDataFrame([(2, "p1"), (3, "p1")], "response_id long, dup_news_id string")
    ledger = call_ledger(requests, responses, questions)
    asked = tmp_path / "asked"
    asked.mkdir()

    def counting(texts: pd.Series, hashes: pd.Series) -> pd.Series:
        for text, key in zip(texts, hashes):
            (asked / f"{key}-{text}-{len(list(asked.iterdir()))}").touch()
        return texts.str.upper()

    answers = None
    for _ in range(2):
        new = ask_open_calls(ledger, requests, answers, {"triagem": counting, "dedup": counting})
        new.write.mode("append").parquet(str(tmp_path / "answers"))
        answers = spark.read.parquet(str(tmp_path / "answers"))
    assert sorted(p.name.split("-")[1] for p in asked.iterdir()) == ["Same", "pair", "same"]
    assert sorted((r.stage, r.response) for r in answers.collect()) == [("dedup", "PAIR"), ("triagem", "SAME"), ("triagem", "SAME")]
