"""Items that many rows repeat are compared once, and every row still gets its answer."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from pressroom.config import Settings
from pressroom.operators import dedup, pairs, stories

START = datetime(2026, 3, 1, tzinfo=timezone.utc)
COPIES = 40
# made-up stories: the first two have similar headlines, the last two close vectors
STORIES = [("Acme compra a Beta", [1.0, 0.0, 0.0]), ("Acme compra Beta", [0.0, 1.0, 0.0]),
           ("Gama vende fábrica", [0.0, 0.1, 1.0]), ("Delta demite presidente", [0.0, 0.0, 1.0])]


@pytest.fixture(scope="module")
def items(spark):
    """Every story many times, a minute apart; the earliest copies have the best scores."""
    rows = [(f"s{s}-{c:03}", title, vector, 90.0 - c, START + timedelta(minutes=c), "published")
            for s, (title, vector) in enumerate(STORIES) for c in range(COPIES)]
    return spark.createDataFrame(
        rows, "news_id string, title string, embedding array<float>, relevance_score double, at timestamp, status string"
    ).cache()


def test_keys_are_compared_instead_of_copies(items):
    # 4 headlines and 4 vectors with themselves, one pair of each both ways round
    assert stories.alike_keys(items, "title", Settings()).count() == 12


@pytest.mark.parametrize("rule", [dedup.dedup_batch_dominated, dedup.dedup_batch_greedy])
def test_copies_in_the_pool_are_dropped_for_the_best(items, rule):
    got = rule(items.withColumnsRenamed({"title": "headline_original", "at": "created_at"}), Settings()).collect()
    first = {"s0": "s0-000", "s1": "s0-000", "s2": "s2-000", "s3": "s2-000"}
    assert {r.news_id: r.dropped_for for r in got} == {
        r.news_id: None if r.news_id == first[r.news_id[:2]] else first[r.news_id[:2]] for r in got
    }
    assert len(got) == 4 * COPIES


def test_copies_share_one_search_for_published_articles(items, monkeypatch):
    met = []
    score = pairs.score_candidates
    monkeypatch.setattr(pairs, "score_candidates", lambda c, *rest: met.append(c.distinct().count()) or score(c, *rest))
    pool = items.withColumnRenamed("title", "headline_original")
    published = items.select("news_id", F.col("title").alias("headline_final"), "embedding", F.lit("published").alias("publication_status"),
                             F.col("at").alias("published_at"), F.lit(None).cast("string").alias("summary_short"))
    got = {r.news_id: r.dup_news_id for r in dedup.find_duplicates(pool, published, Settings()).collect()}
    assert got == {f"s{s}-{c:03}": f"s{s}-000" for s in range(4) for c in range(COPIES)}
    assert max(met) <= 8


PATTERN = 60


@pytest.fixture(scope="module")
def pattern(spark):
    """Made-up headlines that differ in a short name only, so that all of them are alike."""
    rows = [(f"p{i:02}", f"Banco {chr(97 + i % 26)}{i} anuncia novo presidente executivo", None, 90.0 - i, START + timedelta(minutes=i),
             "published", "rejected_keyword" if i % 2 else None, f"source {i}") for i in range(PATTERN)]
    return spark.createDataFrame(rows, "news_id string, title string, embedding array<float>, relevance_score double, at timestamp, "
                                       "status string, qa_flags string, source_name string").cache()
