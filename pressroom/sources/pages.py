"""Fetched article pages to a share image and readable body text.

Extraction is done with built-in regular expressions on the HTML string, so
it stays in the JVM; pages are independent rows and parallelise trivially.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pressroom.functions.text import collapse_spaces, html_unescape

# A quoted value may hold a closing bracket.
_META = r"(?i)<meta\b(?:[^>\"']++|\"[^\"]*\"|'[^']*')*+>"
_OG_PROPERTY = r"(?i)\bproperty\s*=\s*(?:\"og:image\"|'og:image')"
_CONTENT = r"(?is)\bcontent\s*=\s*(?:\"([^\"]*)\"|'([^']*)')"
# Comments, scripts and styles, whichever opens first.
_DROP = r"(?is)<!--.*?-->|<(script|style)\b[^>]*>.*?</\1\s*>"
_ARTICLE = r"(?is)<article\b[^>]*>(.*?)</article\s*>"
_BODY = r"(?is)<body\b[^>]*>(.*?)(?:</body\s*>|$)"
_TAG = r"(?s)<[^>]*>"


def latest_fetches(pages: DataFrame) -> DataFrame:
    """One fetch per URL: the latest, preferring one with HTML on a tie.

    A grouped maximum over a struct: each map task keeps one fetch per URL
    before the shuffle, so a page fetched many times never piles up in one task.
    """
    best = pages.groupBy("url").agg(
        F.max(
            F.struct(
                "fetched_at",
                F.col("html").isNotNull().alias("has_html"),
                "http_status",
                "html",
            )
        ).alias("b")
    )
    return best.select(
        "url",
        F.col("b.http_status").alias("http_status"),
        F.col("b.fetched_at").alias("fetched_at"),
        F.col("b.html").alias("html"),
    )


def og_image(page):
    """The share image that a page without comments names."""
    metas = F.regexp_extract_all(page, F.lit(_META), 0)
    first = F.get(F.filter(metas, lambda m: m.rlike(_OG_PROPERTY)), 0)
    double_q = F.regexp_extract(first, _CONTENT, 1)
    single_q = F.regexp_extract(first, _CONTENT, 2)
    value = F.when(first.rlike(_CONTENT), F.concat(double_q, single_q))
    return html_unescape(value)


def extract_pages(pages: DataFrame) -> DataFrame:
    """Share image and body text of each URL's latest fetch.

    Pages that are not HTTP 200 or have no HTML give nulls.
    """
    latest = latest_fetches(pages)
    ok = (F.col("http_status") == 200) & F.col("html").isNotNull()
    # each step is computed once for the ones after it
    cleaned = latest.select("url", "http_status", F.when(ok, F.regexp_replace("html", _DROP, "")).alias("page"))
    region = F.when(F.col("page").rlike(_ARTICLE), F.regexp_extract("page", _ARTICLE, 1)).when(
        F.col("page").rlike(_BODY), F.regexp_extract("page", _BODY, 1)
    )
    found = cleaned.select("url", "http_status", og_image(F.col("page")).alias("og_image"), F.regexp_replace(region, _TAG, "").alias("text"))
    return found.select("url", "http_status", "og_image", collapse_spaces(html_unescape(F.col("text"))).alias("body_text"))
