"""License notices in whole texts, by column expressions only.

Some names of licenses are found as phrases. Beyond these, an exact
set-similarity join compares every sentence, also one wrapped over lines, with
templates of known notices: tokens are ordered by how many documents use them, rarest first, and
a block can only hold enough of a template if it has one of the template's
first tokens, at a place that leaves enough tokens after it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pressroom.sources.store import materialize

# Phrases whose every place counts, with their labels.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

# Sentences by which works name their license, as words in lower case, with their labels.
TEMPLATES = (
    ("agpl", "you can redistribute it and or modify it under the terms of the gnu affero general public license"),
    ("apache-2.0", "licensed under the apache license version 2 0"),
    (
        "bsd",
        "redistribution and use in source and binary forms with or without modification are permitted"
        " provided that the following conditions are met",
    ),
    ("cc-by-nc-4.0", "licensed under cc by nc 4 0"),
    ("cc-by-sa", "licensed under a creative commons attribution sharealike license"),
    ("cc0", "has waived all copyright and related or neighboring rights to this work under cc0"),
    ("epl-2.0", "made available under the terms of the eclipse public license 2 0"),
    ("gpl", "you can redistribute it and or modify it under the terms of the gnu general public license"),
    ("gpl-3.0", "licensed under the gnu general public license version 3"),
    ("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted"),
    ("lgpl", "you can redistribute it and or modify it under the terms of the gnu lesser general public license"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software"),
    ("mpl-2.0", "this source code form is subject to the terms of the mozilla public license v 2 0"),
    ("unlicense", "this is free and unencumbered software released into the public domain"),
    ("agpl", "spdx license identifier agpl"),
    ("apache-2.0", "spdx license identifier apache"),
    ("bsd", "spdx license identifier bsd"),
    ("cc0", "spdx license identifier cc0"),
    ("epl-2.0", "spdx license identifier epl"),
    ("gpl", "spdx license identifier gpl"),
    ("isc", "spdx license identifier isc"),
    ("lgpl", "spdx license identifier lgpl"),
    ("mit", "spdx license identifier mit"),
    ("mpl-2.0", "spdx license identifier mpl"),
)

# Share of a template's tokens that a block must hold.
CONTAINMENT = 0.8

# Ends of sentences and paragraphs; a single line break is only a space.
_BLOCK_END = r"\n[\x20\t\r]*+\n|(?<=[.!?;])\s++(?=[A-Z])"

# A notice lies within so many words before and after any of its words, in texts of every length.
REACH = 64

# Words: ASCII letters and digits, and everything beyond ASCII.
_WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _words(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(_WORD), F.lit(0))


def _lower(text: Column) -> Column:
    return F.translate(text, _UPPER, _LOWER)


def _windows(words: Column, first_words: Column) -> Column:
    """The words within reach of every place where one of ``first_words`` stands."""
    places = F.filter(F.sequence(F.lit(1), F.size(words)), lambda i: F.array_contains(first_words, F.get(words, i - 1)))
    places = F.when(F.size(words) > 0, places).otherwise(F.array().cast("array<int>"))
    return F.transform(
        places, lambda i: F.slice(words, F.greatest(i - REACH, F.lit(1)), REACH + 1 + F.least(i - 1, F.lit(REACH)))
    )


def _phrase_places(words: Column) -> Column:
    """Where phrases start, with their labels, from the words in lower case."""

    def at(i: Column) -> Column:
        label = F.lit(None).cast("string")
        for phrase, name in PHRASES.items():
            same = [F.get(words, i + n) == word for n, word in enumerate(phrase.split())]
            whole = same[0]
            for one in same[1:]:
                whole = whole & one
            label = F.when(whole, name).otherwise(label)
        return F.struct(i.cast("long").alias("word"), label.alias("label"))

    places = F.transform(F.sequence(F.lit(0), F.size(words) - 1), at)
    return F.filter(places, lambda p: p["label"].isNotNull())


def template_order(docs: DataFrame, templates: Sequence[tuple[str, str]]) -> list[list[str]]:
    """The tokens of each template, those in the fewest documents first."""
    known = sorted({w for _, t in templates for w in t.split()})
    used = F.array_intersect(_words(_lower(F.col("text"))), F.array(*map(F.lit, known)))
    counts = {r.word: r["count"] for r in docs.select(F.explode(used).alias("word")).groupBy("word").count().collect()}
    return [sorted(set(t.split()), key=lambda w: (counts.get(w, 0), w)) for _, t in templates]


def matching_blocks(docs: DataFrame, templates: Sequence[tuple[str, str]] = TEMPLATES) -> DataFrame:
    """doc_id, text_key, label and containment wherever ``docs`` hold enough of a template.

    ``docs`` has ``doc_id``, ``text_key`` and ``text``. A match lies in one
    sentence, within reach of one of the template's first tokens. Templates
    that could pass for each other are told apart by the words in which they
    differ: a match needs one of its own, and has none of the others'.
    """
    spark = docs.sparkSession
    order = template_order(docs, templates)
    ranked = sorted({w for words in order for w in words}, key=lambda w: min(o.index(w) for o in order if w in o))
    firsts, least = [], len(ranked)
    for (label, _), words in zip(templates, order):
        needed = -int(-CONTAINMENT * len(words) // 1)
        least = min(least, needed)
        alike = [o for o in order if o != words and len(set(o) & set(words)) >= needed]
        own = sorted({w for o in alike for w in set(words) - set(o)}) or words
        others = sorted({w for o in alike for w in o} - set(words))
        firsts += [(word, label, i, words, needed, own, others) for i, word in enumerate(words[: len(words) - needed + 1])]
    # a few lines for each template, whatever the size of the input
    prefixes = F.broadcast(
        spark.createDataFrame(
            firsts,
            "token string, label string, place int, template array<string>, needed int, own array<string>, others array<string>",
        )
    )
    first_words = sorted({f[0] for f in firsts})
    known, starts = F.array(*map(F.lit, ranked)), F.array(*map(F.lit, first_words))
    blocks = (
        docs.where(F.col("text").rlike(rf"(?i)(?<![a-z0-9])(?:{'|'.join(first_words)})(?![a-z0-9])"))
        .select("doc_id", "text_key", F.explode(F.split("text", _BLOCK_END)).alias("block"))
        .select("doc_id", "text_key", _words(_lower(F.col("block"))).alias("words"))
        .where(F.size(F.array_intersect("words", known)) >= least)
        .select("doc_id", "text_key", F.explode(_windows(F.col("words"), starts)).alias("words"))
        .select("doc_id", "text_key", F.array_intersect("words", known).alias("tokens"))
        .where(F.size("tokens") >= least)
    )
    found = blocks.withColumn("token", F.explode("tokens")).join(prefixes, "token")
    # length: enough known tokens; position: enough of the template from this token on
    found = found.where((F.size("tokens") >= F.col("needed")) & (F.size("template") - F.col("place") >= F.col("needed")))
    common = F.size(F.array_intersect("tokens", "template"))
    told_apart = F.arrays_overlap("tokens", "own") & ~F.arrays_overlap("tokens", "others")
    return found.where((common >= F.col("needed")) & told_apart).select(
        "doc_id", "text_key", "label", (common / F.size("template")).alias("containment")
    )


def find_licenses(docs: DataFrame, templates: Sequence[tuple[str, str]] = TEMPLATES) -> DataFrame:
    """Words, phrase places and license labels of every document.

    ``templates`` are pairs of label and notice, the notice as words in lower case.
    ``base_labels`` come from phrases, ``labels`` also from templates; both are
    sorted and distinct. ``score`` is 1 where a phrase stands, else the largest
    share of a template that a block holds, else 0. A null text counts as
    empty; repeated rows are reported each.
    """
    text = F.coalesce("text", F.lit(""))
    keyed = docs.select("doc_id", F.xxhash64(text).alias("text_key"), text.alias("text"))
    none = F.array().cast("array<struct<word:bigint,label:string>>")
    low = F.transform(F.array(_words(_lower(F.col("text")))), _phrase_places)[0]
    places = F.when(F.col("text").rlike("(?i)license|cc"), low).otherwise(none)
    rows = keyed.select("doc_id", "text_key", F.size(_words(F.col("text"))).cast("long").alias("n_words"), places.alias("places"))
    more = (
        matching_blocks(keyed, templates)
        .groupBy("doc_id", "text_key")
        .agg(F.collect_set("label").alias("more"), F.max("containment").alias("containment"))
    )
    more = materialize(more).alias("m")
    rows = rows.alias("r")
    same = F.col("r.doc_id").eqNullSafe(F.col("m.doc_id")) & (F.col("r.text_key") == F.col("m.text_key"))
    base = F.transform("places", lambda p: p["label"])
    return rows.join(more, same, "left").select(
        "r.doc_id",
        "n_words",
        F.size("places").cast("long").alias("n_base"),
        F.array_min("places")["word"].alias("first_word"),
        F.array_max("places")["word"].alias("last_word"),
        F.array_join(F.array_sort(F.array_distinct(base)), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union(base, F.coalesce("more", F.array().cast("array<string>")))), ",").alias("labels"),
        F.when(F.size("places") > 0, 1.0).otherwise(F.coalesce("containment", F.lit(0.0))).alias("score"),
    )
