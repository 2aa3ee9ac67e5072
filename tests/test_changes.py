"""Folding a change log: against applying the changes one after another, whole and in portions."""

from __future__ import annotations

import pytest

from pressroom.operators.changes import fold_changes
from pressroom.plans.context import JobContext
from pressroom.plans.maintenance import raw_news_compaction


def apply_in_order(base: list[dict], changes: list[dict]) -> dict[str, dict]:
    rows = {r["news_id"]: dict(r) for r in base}
    for c in sorted(changes, key=lambda c: (c["run_at"], c["step"], c["change_id"])):
        row = rows.get(c["news_id"])
        if c["op"] == "insert" and row is None:
            rows[c["news_id"]] = {k: c.get(k) for k in base[0]}
        elif c["op"] == "patch" and row is not None:
            for name in c["set_columns"]:
                if name in row and name != "news_id":
                    row[name] = c[name]
            row["updated_at"] = c["run_at"]
    return rows


def _dicts(df):
    return [r.asDict() for r in df.collect()]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_compaction_equals_applying_the_changes(spark, data_root, folder):
    t = JobContext(spark, str(data_root / folder)).tables
    want = apply_in_order(_dicts(t.raw_news), _dicts(t.raw_news_changes))
    got = _dicts(raw_news_compaction(spark, str(data_root / folder)))
    assert len(got) == len(want)
    assert {r["news_id"]: r for r in got} == want


def test_portions_unknown_columns_and_early_patches(spark):
    # made-up changes: a patch before its insert, a second insert, nulls, an unknown column and operation
    base = spark.createDataFrame([("a", "old", 1, None), ("b", "old", 2, None)], "news_id string, status string, n int, updated_at int")
    schema = "change_id long, run_at int, step int, op string, news_id string, set_columns array<string>, status string, n int, updated_at int"
    rows = [
        (1, 1, 1, "patch", "c", ["status"], "lost", None, None),
        (2, 1, 2, "insert", "c", [], "first", 5, 1),
        (3, 2, 1, "insert", "c", [], "second", 6, 2),
        (4, 2, 2, "patch", "c", ["n", "news_id", "none"], "x", None, None),
        (5, 2, 1, "patch", "a", ["status"], "two", None, None),
        (6, 3, 1, "patch", "a", [], "three", 9, 9),
        (7, 3, 1, "delete", "b", ["status"], "gone", None, None),
        (8, 3, 1, "insert", "a", [], "again", 7, 7),
        (9, 2, 1, "patch", "a", ["status", "n"], "tie", 3, None),
    ]
    changes = spark.createDataFrame(rows[::-1], schema)
    want = apply_in_order(_dicts(base), _dicts(changes))
    assert want["c"] == {"news_id": "c", "status": "first", "n": None, "updated_at": 2}

    assert {r["news_id"]: r for r in _dicts(fold_changes(base, changes))} == want
    for split in (1, 2, 3):
        early = fold_changes(base, changes.where(f"run_at < {split}"))
        assert {r["news_id"]: r for r in _dicts(fold_changes(early, changes.where(f"run_at >= {split}")))} == want
