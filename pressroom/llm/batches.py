"""Texts of an Arrow batch as one array of bytes, and their words as one Arrow array.

Working on the bytes of many texts at once keeps numpy and Arrow in charge of
the loops; Python code only sees the distinct words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Bytes of text that are worked on at once; a longer text makes a slice of its own.
SLICE_BYTES = 2_000_000

# ASCII white space: tab to carriage return, and the space.
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True

# Upper-case ASCII letters to lower case; every other byte stays.
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts, and where each text starts, with the end as last entry.

    A null text has no bytes.
    """
    texts = texts.fill_null("").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    starts = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if data is None or starts[-1] == starts[0]:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[starts[0] : starts[-1]], starts - starts[0]


def slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges that cover ``texts``, each of at most ``limit`` bytes or a single row."""
    _, starts = text_bytes(texts)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(starts, starts[first] + limit, side="right")) - 1
        last = min(max(last, first + 1), len(texts))
        yield first, last
        first = last


def lowered(data: np.ndarray) -> np.ndarray:
    """The bytes with A-Z in lower case."""
    return _LOWER[data]


def words(data: np.ndarray, starts: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """Runs of bytes other than ASCII white space, and where each text's words start."""
    inside = ~_SPACE[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    firsts = starts[:-1][starts[:-1] < len(data)]
    begins[firsts] = inside[firsts]
    return _strings(data[inside], np.cumsum(inside), begins, inside, starts)


def spaced_words(data: np.ndarray, starts: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """Words with the white space before them, and where each text's words start.

    A text is only cut before ASCII white space that follows an ASCII
    character or a two-byte letter. Other white space takes two bytes with a
    lower first byte, or three, so no run of white space is ever cut.
    """
    space = _SPACE[data]
    begins = np.zeros(len(data), dtype=bool)
    if len(data) > 1:
        solid = ~space & (data < 0x80)
        solid[1:] |= (data[1:] >= 0x80) & (data[:-1] >= 0xC3) & (data[:-1] < 0xE0)
        begins[1:] = space[1:] & solid[:-1]
    begins[starts[:-1][starts[:-1] < len(data)]] = True
    return _strings(data, None, begins, None, starts)


def _strings(kept, places, begins, inside, starts) -> tuple[pa.Array, np.ndarray]:
    """One string per ``begins`` over the kept bytes; ``places`` counts the kept bytes so far."""
    at = np.flatnonzero(begins)
    offsets = at if places is None else places[at] - 1
    offsets = np.append(offsets, len(kept)).astype(np.int64)
    strings = pa.LargeStringArray.from_buffers(len(at), pa.py_buffer(offsets), pa.py_buffer(kept))
    return strings, np.searchsorted(at, starts)


def sums(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Sum of ``values`` in each range between neighbouring ``starts``."""
    total = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
    return total[starts[1:]] - total[starts[:-1]]


def ranges(first: np.ndarray, length: np.ndarray) -> np.ndarray:
    """The numbers ``first[i] .. first[i] + length[i] - 1`` of every i, one range after another."""
    if not len(length) or not length.sum():
        return np.zeros(0, np.int64)
    ends = np.cumsum(length)
    return np.arange(ends[-1]) + np.repeat(first - (ends - length), length)
