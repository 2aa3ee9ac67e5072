"""Fragments shared by the DuckDB reference statements of several jobs."""

from __future__ import annotations

AS_OF_SQL = "TIMESTAMPTZ '2026-03-04 10:00:00+00'"

# Trigram set and similarity, written out in DuckDB list functions.
TRIGRAMS_SQL = (
    "list_distinct(flatten(list_transform("
    "regexp_extract_all(lower(coalesce({x}, '')), '[\\p{{L}}\\p{{N}}]+'), "
    "lambda w: list_transform(range(1, length('  ' || w || ' ') - 1), "
    "lambda i: substring('  ' || w || ' ', i, 3)))))"
)


def trigram_sql(a: str, b: str) -> str:
    ta, tb = TRIGRAMS_SQL.format(x=a), TRIGRAMS_SQL.format(x=b)
    union = f"len(list_distinct(list_concat({ta}, {tb})))"
    return f"(CASE WHEN {union} = 0 THEN 0.0 ELSE len(list_intersect({ta}, {tb})) / {union} END)"


def cosine_sql(a: str, b: str) -> str:
    da, db = f"{a}::DOUBLE[]", f"{b}::DOUBLE[]"
    return (
        f"(CASE WHEN {a} IS NULL OR {b} IS NULL OR len({a}) <> len({b}) THEN NULL "
        f"WHEN list_dot_product({da}, {da}) = 0 OR list_dot_product({db}, {db}) = 0 THEN NULL "
        f"ELSE list_dot_product({da}, {db}) / "
        f"(sqrt(list_dot_product({da}, {da})) * sqrt(list_dot_product({db}, {db}))) END)"
    )


# The reply in force per (news_id, stage), unfenced, with its JSON field types.
LATEST_REPLIES_SQL = """
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY news_id, stage
                               ORDER BY attempt DESC, received_at DESC, response_id DESC) AS rn,
         count(*) OVER (PARTITION BY news_id, stage) AS n_replies
  FROM llm_responses),
t AS (SELECT *, regexp_replace(response, '^\\s+|\\s+$', '', 'g') AS trimmed FROM ranked WHERE rn = 1),
u AS (SELECT *, CASE WHEN regexp_matches(trimmed, '^```(?:json)?(?s:.*)```$')
                     THEN regexp_extract(trimmed, '^```(?:json)?((?s:.*))```$', 1)
                     ELSE trimmed END AS body FROM t)
SELECT news_id, stage, n_replies,
       CASE WHEN coalesce(json_valid(body), false) THEN body END AS body,
       coalesce(json_valid(body), false)
         AND json_type(CASE WHEN coalesce(json_valid(body), false) THEN body END) = 'OBJECT' AS is_object
FROM u
"""
