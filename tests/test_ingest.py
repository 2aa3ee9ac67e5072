"""Feed parsing, quarantine, exact dedup and ingest against Python's XML parser."""

from __future__ import annotations

import xml.etree.ElementTree as ET

import pytest
from tests.conftest import duckdb_over


def _fetches(base):
    con = duckdb_over(base)
    return con.execute("SELECT fetch_id, source_name, fetched_at, xml FROM feed_fetches").fetchall()


def brute_items(fetches):
    items, quarantine = [], {}
    for fid, src, at, xml in fetches:
        if xml is None:
            quarantine[fid] = "null"
            continue
        try:
            root = ET.fromstring(xml.encode("utf-8"))
        except ET.ParseError:
            quarantine[fid] = "malformed"
            continue
        channel = root.find("channel") if root.tag == "rss" else None
        if channel is None:
            quarantine[fid] = "not_rss"
            continue
        for pos, it in enumerate(channel.findall("item"), start=1):
            def text(tag):
                el = it.find(tag)
                return None if el is None else (el.text or "")
            link = text("link")
            enc = it.find("enclosure")
            items.append({
                "fetch_id": fid, "source_name": src, "fetched_at": at, "position": pos,
                "title": text("title"), "link": link.strip() if link is not None else None,
                "guid": text("guid"), "pub_date": text("pubDate"), "description": text("description"),
                "image_url": enc.get("url") if enc is not None else None,
            })
    return items, quarantine


def test_feed_dates(spark):
    from pyspark.sql import functions as F

    from pressroom.functions.times import parse_feed_date

    values = ["Mon, 12 Jan 2026 05:03:05 -0300", "12 Jan 2026 08:03:05 +0000", "2026-01-12T08:03:05Z",
              "ontem", None, "Tue, 31 Feb 2026 10:00:00 +0000"]
    df = spark.createDataFrame([(v,) for v in values], "d string")
    got = [r[0] for r in df.select(F.date_format(parse_feed_date(F.col("d")), "yyyy-MM-dd HH:mm:ss")).collect()]
    assert got == ["2026-01-12 08:03:05", "2026-01-12 08:03:05", "2026-01-12 08:03:05", None, None, None]


def test_combining_accents_match_and_slug_like_composed_ones(spark):
    from pyspark.sql import functions as F

    from pressroom.functions.text import fold_for_match, slugify

    df = spark.createDataFrame([("fal\u00eancia",), ("fale\u0302ncia",), ("f\u1ea1l\u1ebfncia",)], "t string")
    got = df.select(fold_for_match(F.col("t")), slugify(F.col("t"), 80)).collect()
    assert {tuple(r) for r in got} == {("falencia", "falencia")}
