"""Finds benchmark items inside training documents, allowing for small edits.

An item may differ by a budget of edits. Cut into one piece more than the
budget, at least one piece of a copy is unharmed (the pigeonhole principle).
One automaton finds the exact pieces of all items in a single pass over a
text, and Myers' bit-parallel distance verifies the places they point to.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pressroom.sources.store import ship_package

# Edits allowed per character of an item.
EDIT_SHARE = 0.05

# Characters from which on items may be edited. Shorter ones must stand in a text as they are, and as whole words:
# an edit could turn them into another phrase.
SHORTEST_EDITED = 32

# Letters of scripts that write words without spaces between them.
_UNSPACED = re.compile("[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u2e80-\ua4cf\uf900-\ufaff\U00020000-\U0003ffff]")

# Characters of benchmark text that are matched in one pass. More items take more passes.
PASS_CHARS = 8_000_000


def normalized(text: str | None) -> str:
    """Lower case, with single spaces."""
    return " ".join((text or "").lower().split())


def _within_word(text: str, at: int) -> bool:
    """Whether the place before character ``at`` lies inside a word."""
    around = text[max(0, at - 1) : at + 1]
    return 0 < at < len(text) and around.isalnum() and not _UNSPACED.search(around)


def closest(pattern: str, text: str) -> tuple[int, int]:
    """The fewest edits that turn ``pattern`` into some part of ``text``, and where that part first ends."""
    places: dict[str, int] = {}
    for i, c in enumerate(pattern):
        places[c] = places.get(c, 0) | 1 << i
    every, last = (1 << len(pattern)) - 1, 1 << len(pattern) - 1
    up, down, distance = every, 0, len(pattern)
    best, end = distance, 0
    for at, c in enumerate(text, 1):
        same = places.get(c, 0)
        across = (((same & up) + up) ^ up) | same | down
        rise, fall = down | ~(across | up) & every, up & across
        distance += bool(rise & last) - bool(fall & last)
        if distance < best:
            best, end = distance, at
        rise, fall = rise << 1 & every, fall << 1 & every
        vertical = same | down
        up, down = fall | ~(vertical | rise) & every, rise & vertical
    return best, end


class Matcher:
    """Searches texts for a bounded list of items."""

    def __init__(self, items: list[tuple[object, str]], shortest_edited: int = SHORTEST_EDITED):
        import ahocorasick

        self.shortest_edited = shortest_edited
        self.items = [(key, normalized(text)) for key, text in items]
        self.pieces = ahocorasick.Automaton()
        sources: dict[str, list[tuple[int, int]]] = {}
        for i, (_, text) in enumerate(self.items):
            if not text:
                continue
            parts = self.budget(i) + 1
            cuts = [len(text) * n // parts for n in range(parts + 1)]
            for a, b in zip(cuts, cuts[1:]):
                sources.setdefault(text[a:b], []).append((i, b))
        for piece, found in sources.items():
            self.pieces.add_word(piece, found)
        self.pieces.make_automaton()

    def budget(self, item: int) -> int:
        size = len(self.items[item][1])
        return int(EDIT_SHARE * size) if size >= self.shortest_edited else 0

    def search(self, text: str | None) -> dict[int, tuple[int, int]]:
        """The items that ``text`` holds: their edits, and where the passage ends in the normalized text."""
        text = normalized(text)
        found: dict[int, tuple[int, int]] = {}
        if not len(self.pieces):
            return found
        tried: set[tuple[int, int]] = set()
        for end, sources in self.pieces.iter(text):
            for item, offset in sources:
                start = end + 1 - offset  # of an unedited copy
                if (item, start) in tried or found.get(item, (1,))[0] == 0:
                    continue
                tried.add((item, start))
                pattern, budget = self.items[item][1], self.budget(item)
                if len(pattern) < self.shortest_edited:
                    if not _within_word(text, start) and not _within_word(text, end + 1):
                        found[item] = 0, end + 1
                    continue
                low = max(0, start - budget)
                edits, stop = closest(pattern, text[low : start + len(pattern) + budget])
                if edits <= budget and edits < found.get(item, (budget + 1,))[0]:
                    found[item] = edits, low + stop
        return found


def _passes(benchmark: DataFrame) -> Iterator[list[tuple[object, str]]]:
    """The items, in lists of about ``PASS_CHARS`` characters at most."""
    items = benchmark.where("text IS NOT NULL").select(F.col("item_id").cast("string"), "text")
    total = items.agg(F.sum(F.length("text"))).first()[0] or 0
    passes = 2 * total // PASS_CHARS + 1
    for n in range(passes):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == n)
        yield [tuple(row) for row in part.distinct().collect()]


def find_leaks(docs: DataFrame, benchmark: DataFrame, shortest_edited: int = SHORTEST_EDITED) -> DataFrame:
    """One row per document and benchmark item that it holds, with the edits between them.

    Items of fewer than ``shortest_edited`` characters are only found unedited.
    ``passage_end`` counts characters of the normalized text. Documents
    without a match have no row, null and empty texts never match, and a
    repeated document row is reported each time.
    """
    spark = docs.sparkSession
    ship_package(spark)
    kinds = [docs.schema["doc_id"].dataType.simpleString(), benchmark.schema["item_id"].dataType.simpleString()]
    schema = f"doc_id {kinds[0]}, item_id string, edits int, passage_end long"
    out = None
    for items in _passes(benchmark):
        shared = spark.sparkContext.broadcast(items)

        def search(parts: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            matcher = Matcher(shared.value, shortest_edited)
            for part in parts:
                rows = [
                    (row, matcher.items[item][0], edits, end)
                    for row, text in enumerate(part.column(1))
                    for item, (edits, end) in matcher.search(text.as_py()).items()
                ]
                row, item, edits, end = zip(*rows) if rows else ((), (), (), ())
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column(0).take(pa.array(row, pa.int64())),
                        pa.array(item, pa.string()),
                        pa.array(edits, pa.int32()),
                        pa.array(end, pa.int64()),
                    ],
                    names=["doc_id", "item_id", "edits", "passage_end"],
                )

        found = docs.select("doc_id", "text").mapInArrow(search, schema)
        found = found.withColumn("item_id", F.col("item_id").cast(kinds[1]))
        out = found if out is None else out.unionByName(found)
    return out


def without_leaks(docs: DataFrame, benchmark: DataFrame, shortest_edited: int = SHORTEST_EDITED) -> DataFrame:
    """The documents that hold no benchmark item, with all their columns."""
    spark = docs.sparkSession
    ship_package(spark)
    column = docs.columns.index("text")
    for items in _passes(benchmark):
        shared = spark.sparkContext.broadcast(items)

        def keep(parts: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            matcher = Matcher(shared.value, shortest_edited)
            for part in parts:
                yield part.filter(pa.array([not matcher.search(t.as_py()) for t in part.column(column)], pa.bool_()))

        docs = docs.mapInArrow(keep, docs.schema)
    return docs
