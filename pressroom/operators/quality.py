"""Declared table constraints checked as a data-quality report.

Each rule yields rows ``(constraint, value, rows)``: for key and unique rules
the value is the repeated key; for not-null and allowed-value rules it is the
row's first column. A table is read once for all of its rules, and the counts
combine partially before the shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    name: str
    kind: str  # "repeated", "null" or "value"
    column: str
    allowed: tuple[str, ...] = ()


def _hit(first_col: str, rule: Rule) -> Column:
    """What a row counts towards under a rule, or null: a broken row rule, or a key that must not repeat."""
    c = F.col(rule.column)
    if rule.kind == "repeated":
        applies, value = c.isNotNull(), c
    else:
        applies = c.isNull() if rule.kind == "null" else ~c.isin(*rule.allowed)
        value = F.col(first_col)
    return F.when(applies, F.struct(F.lit(rule.name).alias("constraint"), value.cast("string").alias("value")))


def violations(df: DataFrame, rules: list[Rule], table: str | None = None) -> DataFrame:
    """All rules in one scan and one grouped count."""
    hits = F.array_compact(F.array(*[_hit(df.columns[0], rule) for rule in rules]))
    counted = df.select(F.inline(hits)).groupBy("constraint", "value").agg(F.count(F.lit(1)).alias("rows"))
    keys = [rule.name for rule in rules if rule.kind == "repeated"]
    out = counted.where((F.col("rows") > 1) | ~F.col("constraint").isin(*keys))
    if table is not None:
        out = out.select(F.lit(table).alias("table"), "constraint", "value", "rows")
    return out


RAW_RULES = [
    Rule("news_id_null", "null", "news_id"),
    Rule("news_id_repeated", "repeated", "news_id"),
    Rule("source_url_repeated", "repeated", "source_url"),
    Rule("status_null", "null", "status"),
    Rule("status_value", "value", "status",
         ("pending", "triagem_llm", "rejected", "approved", "published")),
    Rule("created_at_null", "null", "created_at"),
    Rule("updated_at_null", "null", "updated_at"),
    Rule("relevance_score_null", "null", "relevance_score"),
]

PUBLISHED_RULES = [
    Rule("news_id_null", "null", "news_id"),
    Rule("news_id_repeated", "repeated", "news_id"),
    Rule("slug_repeated", "repeated", "slug"),
    Rule("source_url_repeated", "repeated", "source_url"),
    Rule("headline_null", "null", "headline_final"),
    Rule("status_null", "null", "publication_status"),
    Rule("status_value", "value", "publication_status", ("published", "expired")),
    Rule("published_at_null", "null", "published_at"),
    Rule("created_at_null", "null", "created_at"),
    Rule("updated_at_null", "null", "updated_at"),
]

ARCHIVE_RULES = [
    Rule("archive_id_null", "null", "news_id"),
    Rule("archive_id_repeated", "repeated", "news_id"),
    Rule("archive_headline_null", "null", "headline_final"),
]

SITEMAP_URL_RULES = [
    Rule("news_id_null", "null", "news_id"),
    Rule("news_id_repeated", "repeated", "news_id"),
    Rule("url_null", "null", "url"),
    Rule("url_repeated", "repeated", "url"),
    *[
        Rule(f"{c}_null", "null", c)
        for c in ("slug", "category", "status", "is_indexable", "published_at", "expires_at",
                  "lastmod", "created_at", "updated_at")
    ],
    Rule("status_value", "value", "status", ("published", "expired", "deleted")),
]

SITEMAP_LOG_RULES = [
    Rule("id_null", "null", "id"),
    Rule("id_repeated", "repeated", "id"),
    Rule("run_type_null", "null", "run_type"),
    Rule("run_type_value", "value", "run_type", ("sync_on_publish", "reconcile_expired", "gsc_submit")),
    Rule("ran_at_null", "null", "ran_at"),
    Rule("committed_null", "null", "committed"),
]


def raw_constraint_violations(raw: DataFrame) -> DataFrame:
    return violations(raw, RAW_RULES)


def published_constraint_violations(published: DataFrame, archive: DataFrame) -> DataFrame:
    return violations(published, PUBLISHED_RULES, "published_news").unionByName(
        violations(archive, ARCHIVE_RULES, "expired_news")
    )


def sitemap_constraint_violations(urls: DataFrame, log: DataFrame) -> DataFrame:
    return violations(urls, SITEMAP_URL_RULES, "sitemap_urls").unionByName(
        violations(log, SITEMAP_LOG_RULES, "sitemap_log")
    )
