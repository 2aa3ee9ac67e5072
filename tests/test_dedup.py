"""Duplicate detection against brute force and hand-built cases."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from pressroom.config import Settings
from pressroom.operators import dedup
from pressroom.plans import publish
from tests import pyref
from tests.conftest import duckdb_over

AS_OF = dt.datetime(2026, 3, 4, 10, 0, tzinfo=dt.timezone.utc)


def _pool_rows(con):
    rows = con.execute("""
        SELECT r.news_id, r.relevance_score, r.created_at, r.headline_original, v.embedding
        FROM raw_news r LEFT JOIN (
          SELECT news_id, CASE WHEN count(DISTINCT embedding) = 1 AND count(embedding) = count(*)
                               THEN min(embedding) END AS embedding
          FROM (SELECT *, max(embedded_at) OVER (PARTITION BY news_id) AS latest FROM item_embeddings)
          WHERE embedded_at = latest GROUP BY news_id) v USING (news_id)
        WHERE r.status = 'approved'""").fetchall()
    return sorted(rows, key=lambda r: (-r[1], r[2], r[0]))


def _match(a, b, s: Settings) -> bool:
    c = pyref.cosine(a[4], b[4])
    return (c is not None and c >= s.sim_high) or pyref.trigram_sim(a[3], b[3]) >= s.trgm_high


def brute_greedy(rows, s):
    kept, out = [], {}
    for r in rows:
        hit = next((k for k in kept if _match(k, r, s)), None)
        if hit is None:
            kept.append(r)
            out[r[0]] = (True, None)
        else:
            out[r[0]] = (False, hit[0])
    return out


def brute_dominated(rows, s):
    out = {}
    for i, r in enumerate(rows):
        hit = next((e for e in rows[:i] if _match(e, r, s)), None)
        out[r[0]] = (hit is None, hit[0] if hit else None)
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_greedy_and_dominated_match_brute_force(spark, data_root, folder):
    base = data_root / folder
    rows = _pool_rows(duckdb_over(base))
    s = Settings()
    got_g = {r.news_id: (r.kept, r.dropped_for) for r in publish.dedup_batch_greedy(spark, str(base)).collect()}
    got_d = {r.news_id: (r.kept, r.dropped_for) for r in publish.dedup_batch_dominated(spark, str(base)).collect()}
    assert got_g == brute_greedy(rows, s)
    assert got_d == brute_dominated(rows, s)
    # no two greedy survivors match
    kept = [r for r in rows if got_g[r[0]][0]]
    assert not any(_match(a, b, s) for i, a in enumerate(kept) for b in kept[i + 1:])


def _pool_df(spark, items):
    """Approved items (made up for the test): (id, score, headline, vector)."""
    return spark.createDataFrame(
        [(i, Decimal(str(sc)), AS_OF - dt.timedelta(minutes=n), h, v)
         for n, (i, sc, h, v) in enumerate(items)],
        "news_id string, relevance_score decimal(5,2), created_at timestamp, "
        "headline_original string, embedding array<float>",
    )


def test_chain_greedy_keeps_a_and_c_dominated_keeps_a(spark):
    # A matches B by title, B matches C by title, A and C do not match
    items = [
        ("A", 90, "alfa beta gama delta", None),
        ("B", 85, "alfa beta gama delta epsilon zeta", None),
        ("C", 80, "gama delta epsilon zeta eta teta", None),
    ]
    s = Settings()
    assert pyref.trigram_sim(items[0][2], items[1][2]) >= 0.55
    assert pyref.trigram_sim(items[1][2], items[2][2]) >= 0.55
    assert pyref.trigram_sim(items[0][2], items[2][2]) < 0.55
    pool = _pool_df(spark, items)
    g = {r.news_id: r.kept for r in dedup.dedup_batch_greedy(pool, s).collect()}
    d = {r.news_id: r.kept for r in dedup.dedup_batch_dominated(pool, s).collect()}
    assert g == {"A": True, "B": False, "C": True}
    assert d == {"A": True, "B": False, "C": False}


def _vec(cos: float) -> list[float]:
    """A 2-d unit vector at the given cosine to (1, 0)."""
    return [cos, (1 - cos * cos) ** 0.5]


def _published(spark, rows):
    """Published articles (made up for the test): (id, headline, vector, days ago, status)."""
    return spark.createDataFrame(
        [(i, h, f"resumo {i}", v, AS_OF - dt.timedelta(days=d), st) for i, h, v, d, st in rows],
        "news_id string, headline_final string, summary_short string, embedding array<float>, "
        "published_at timestamp, publication_status string",
    )


def test_zones_thresholds_and_winner_rule(spark):
    s = Settings()
    unit = [1.0, 0.0, 0.0, 0.0]
    pool = _pool_df(spark, [
        ("q_high", 90, "xx", unit),
        ("q_gray", 90, "yy", unit),
        ("q_none", 90, "zz", [1.0, 0.0]),
        ("q_mix", 90, "banco compra seguradora paulista", [1.0, 0.0]),
        ("q_title", 90, "grupo aprova plano de recuperacao judicial", None),
    ])
    # integer vectors whose cosine to ``unit`` is exactly 4/5 and 31/50
    pub = _published(spark, [
        ("p_high", "aaa", [4.0, 3.0, 0.0, 0.0], 1, "published"),
    ])
    got = {r.news_id: r for r in dedup.find_duplicates(pool.where("news_id = 'q_high'"), pub, s).collect()}
    assert got["q_high"].zone == "high"

    pub = _published(spark, [("p_gray", "aaa", [31.0, 39.0, 3.0, 3.0], 1, "published")])
    got = {r.news_id: r for r in dedup.find_duplicates(pool.where("news_id = 'q_gray'"), pub, s).collect()}
    assert got["q_gray"].zone == "gray"

    pub = _published(spark, [("p_low", "aaa", _vec(0.6199), 1, "published")])
    assert dedup.find_duplicates(pool.where("news_id = 'q_none'"), pub, s).count() == 0

    # (sim .75, trg low) beats (sim .30, trg .60): the larger greatest() wins, as gray
    pub = _published(spark, [
        ("p_cos", "nada em comum", _vec(0.75), 1, "published"),
        ("p_trg", "banco compra seguradora", _vec(0.30), 1, "published"),
    ])
    assert 0.55 <= pyref.trigram_sim("banco compra seguradora paulista", "banco compra seguradora") < 0.75
    got = dedup.find_duplicates(pool.where("news_id = 'q_mix'"), pub, s).collect()
    assert [(r.dup_news_id, r.zone) for r in got] == [("p_cos", "gray")]

    # identical title, but expired or without a vector: no match; five days exactly: match
    title = "grupo aprova plano de recuperacao judicial"
    pub = _published(spark, [
        ("p_expired", title, _vec(0.1), 1, "expired"),
        ("p_novec", title, None, 1, "published"),
    ])
    checks = dedup.dedup_check(pool.where("news_id = 'q_title'"), pub, s).collect()
    assert [(r.zone, r.dup_news_id) for r in checks] == [("none", None)]
    pub = _published(spark, [("p_edge", title, _vec(0.1), 5, "published")])
    got = dedup.find_duplicates(pool.where("news_id = 'q_title'"), pub, s).collect()
    assert [(r.dup_news_id, r.zone) for r in got] == [("p_edge", "high")]


def test_approximate_search_keeps_title_matches_and_recall(spark, data_root):
    base = str(data_root / "sf0.01")
    exact = {r.news_id: r for r in publish.find_duplicates(spark, base).collect()}
    approx = {r.news_id: r for r in publish.find_duplicates_approx(spark, base).collect()}
    for k, r in approx.items():
        assert (r.similaridade is not None and r.similaridade >= 0.62) or r.trgm >= 0.55
        assert r.zone == ("high" if (r.similaridade or 0) >= 0.80 or r.trgm >= 0.55 else "gray")
    hit = sum(1 for k in exact if k in approx)
    assert hit >= 0.95 * len(exact)
    same = sum(1 for k, r in approx.items() if k in exact and exact[k].dup_news_id == r.dup_news_id)
    assert same >= 0.95 * len(approx)
    for k, r in exact.items():
        if r.trgm >= 0.55:
            assert k in approx


def test_trigram_edge_cases():
    assert pyref.trigram_sim("word", "two words") == pytest.approx(4 / 11)
    assert pyref.trigram_sim("falência", "falencia") == pytest.approx(6 / 12)


def test_spark_trigrams_match_python(spark):
    from pyspark.sql import functions as F

    from pressroom.functions.similarity import trigram_set, trigram_similarity

    pairs = [("word", "two words"), ("falência", "falencia"), ("", "abc"), (None, None),
             ("Ação  S.A. 3T24", "acao sa 3t24"), ("ÉÉ é", "éé")]
    df = spark.createDataFrame(pairs, "a string, b string")
    got = df.select(trigram_similarity(trigram_set(F.col("a")), trigram_set(F.col("b")))).collect()
    for (a, b), (v,) in zip(pairs, got):
        assert v == pytest.approx(pyref.trigram_sim(a, b))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_tiled_cosine_and_prefix_filter_paths(spark, data_root, folder):
    """Small tiles give the cosine search many tile pairs, as large inputs do."""
    from tests.compare import assert_same

    base = data_root / folder
    rows = _pool_rows(duckdb_over(base))
    spark.conf.set("pressroom.tile_rows", "7")
    try:
        got = {r.news_id: (r.kept, r.dropped_for) for r in publish.dedup_batch_greedy(spark, str(base)).collect()}
        assert got == brute_greedy(rows, Settings())
        assert_same(publish.find_duplicates(spark, str(base)), duckdb_over(base), publish.FIND_DUPLICATES_SQL)
    finally:
        spark.conf.unset("pressroom.tile_rows")
