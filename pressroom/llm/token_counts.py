"""Token counts of whole texts by a public byte-level vocabulary.

Ordinary texts are counted word by word (:mod:`pressroom.llm.tokens`). A huge
text is encoded in overlapping chunks with offsets, so no call of the library
holds all of it. Two neighbouring chunks are spliced where both have a token
boundary that no text further away can move: before a single space between
two letters or digits, where the vocabulary always splits. Without such a
place in the overlap, the overlap grows, in the end to the whole chunk.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from pressroom.llm import batches, tokens
from pressroom.sources.store import ship_package

# Characters of one chunk of a huge text; shorter texts are not chunked.
CHUNK_CHARS = 65_536

# Characters that neighbouring chunks share at first.
OVERLAP_CHARS = 512


class Chunk(NamedTuple):
    ids: np.ndarray
    starts: np.ndarray  # of each token, in characters of the whole text
    end: int


def _encode(tokenizer, text: str, start: int, end: int) -> Chunk:
    encoded = tokenizer.encode(text[start:end], add_special_tokens=False)
    starts = np.fromiter((a for a, _ in encoded.offsets), np.int64, len(encoded.ids))
    return Chunk(np.asarray(encoded.ids, np.int64), starts + start, end)


def _seam(text: str, left: Chunk, right: Chunk, start: int) -> tuple[int, int] | None:
    """Index in ``left`` and in ``right`` of the same token after a stable boundary in ``start .. left.end``."""
    at = text.find(" ", start + 1, left.end - 1)
    while at > 0:
        if text[at - 1].isalnum() and text[at + 1].isalnum():
            i, j = np.searchsorted(left.starts, at), np.searchsorted(right.starts, at)
            if i < len(left.ids) and j < len(right.ids) and left.starts[i] == right.starts[j] <= at + 1:
                return int(i), int(j)
        at = text.find(" ", at + 1, left.end - 1)
    return None


def encode_in_chunks(tokenizer, text: str, size: int = CHUNK_CHARS, overlap: int = OVERLAP_CHARS) -> Iterator[np.ndarray]:
    """The ids of ``text``, in runs that follow each other; equal to those of one call over the whole text."""
    first = 0  # where the current chunk begins
    left = _encode(tokenizer, text, 0, min(size, len(text)))
    while left.end < len(text):
        shared, seam = overlap, None
        while seam is None:
            start = max(first, left.end - shared)
            right = _encode(tokenizer, text, start, min(left.end + size, len(text)))
            if start == first:  # the new chunk holds all of the old one
                left = right
                break
            seam = _seam(text, left, right, start)
            shared *= 2
        else:
            i, j = seam
            yield left.ids[:i]
            first = int(right.starts[j])
            left = Chunk(right.ids[j:], right.starts[j:], right.end)
            # what is encoded again from here on must begin with the space before the token
            first -= text[first] != " "
    yield left.ids


def count_texts(texts: pa.Array, tokenizer_path: str, size: int = CHUNK_CHARS) -> np.ndarray:
    """The number of tokens of each text; null counts as empty."""
    long = np.flatnonzero(pc.fill_null(pc.utf8_length(texts), 0).to_numpy(zero_copy_only=False) > size)
    if len(long):
        mask = np.zeros(len(texts), bool)
        mask[long] = True
        short = pc.if_else(pa.array(mask), pa.scalar("", texts.type), texts)
    else:
        short = texts
    counts = tokens.word_tokenizer(tokenizer_path, True).counts(short)
    for i in long.tolist():
        runs = encode_in_chunks(tokens.load(tokenizer_path), texts[i].as_py(), size)
        counts[i] = sum(map(len, runs))
    return counts


def count_tokens(docs: DataFrame, tokenizer_path: str, limit: int = 512) -> DataFrame:
    """Bytes and tokens of every document, and whether it has more than ``limit`` tokens.

    ``tokenizer_path`` is a byte-level ``.json`` file that every executor can
    read. Special strings inside a text count as the library reads them by
    default. A null text counts as empty; repeated rows are counted each.
    """
    ship_package(docs.sparkSession)

    def count(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            texts = part.column(1)
            n_tokens = count_texts(texts, tokenizer_path)
            _, starts = batches.text_bytes(texts)
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pa.array(np.diff(starts)), pa.array(n_tokens), pa.array(n_tokens > limit)],
                names=["doc_id", "n_bytes", "n_tokens", "over_limit"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        count, f"doc_id {kind}, n_bytes long, n_tokens long, over_limit boolean"
    )
