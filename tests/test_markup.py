"""Feeds and pages with unusual but legal markup. All documents are made up for the test."""

from __future__ import annotations

import pytest

from pressroom.operators.diagnostics import feed_yield, link_credit
from pressroom.sources.pages import extract_pages

FETCH = "fetch_id long, source_name string, fetched_at timestamp, xml string"


def _feed(items: str, before: str = "", after: str = "") -> str:
    return f'<?xml version="1.0"?>{before}<rss version="2.0"><channel>{items}</channel></rss>{after}'


def _item(title: str, link: str = "http://a/1") -> str:
    return f"<item><title>{title}</title><link>{link}</link></item>"


@pytest.mark.parametrize("page, image, text", [
    ("<body>one <!-- <p>hidden</p> --> two</body>", None, "one two"),
    ("<body><!-- <article>old</article> -->real</body>", None, "real"),
    ("<body><script>'<!--'</script>kept<!-- gone --></body>", None, "kept"),
    ('<head><meta property="og:image" content="http://a/?q=1>2"></head><body>x</body>', "http://a/?q=1>2", "x"),
    ("<head><!-- <meta property='og:image' content='old'> --><meta content='a&amp;b' property='og:image'></head>", "a&b", None),
])
def test_pages(spark, page, image, text):
    pages = spark.createDataFrame([("u", 200, None, page)], "url string, http_status int, fetched_at timestamp, html string")
    row = extract_pages(pages).first()
    assert (row.og_image, row.body_text) == (image, text)


def test_links_count_once_however_often_they_are_stored_or_carried(spark):
    def rows(source, fetch, hour, links):
        return fetch, source, f"2026-01-01 0{hour}:00:00", _feed("".join(_item("t", x) for x in links))

    fetches = spark.createDataFrame(
        [rows("a", 1, 2, ["k", "n", "n"]), rows("b", 2, 1, ["n", "m"]), rows("a", 3, 3, ["o"])],
        "fetch_id long, source_name string, at string, xml string",
    ).selectExpr("fetch_id", "source_name", "CAST(at AS timestamp) AS fetched_at", "xml")
    raw = spark.createDataFrame([("k",), ("k",), (None,)], "source_url string")
    found = {r.source_name: (r["items"], r.links, r.new_links) for r in feed_yield(fetches, raw).collect()}
    assert found == {"a": (4, 3, 2), "b": (2, 2, 2)}
    credit = {r.source_name: tuple(r)[1:] for r in link_credit(fetches, raw).collect()}
    assert credit == {"a": (3, 2, 2, 2, 1), "b": (2, 2, 1, 2, 2)}
