"""Language of whole texts by a small convolutional network over bytes.

Filters of several widths slide over windows of fixed length; each filter's
largest answer in a window feeds a softmax over the languages. The network is
trained in numpy on labelled text. For prediction, the weights of two
neighbouring bytes are added up beforehand, so a filter costs one or two
table look-ups per position.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pressroom.llm import batches
from pressroom.sources.store import ship_package

WIDTHS = (2, 3, 4)
FILTERS = 16  # of each width
WINDOW = 256  # bytes
STEP = WINDOW - max(WIDTHS) + 1  # so that every run of bytes lies in some window

# Labelled documents to learn from, of each language and in all; a window of each.
SAMPLE_PER_LANGUAGE = 2_000
SAMPLE = 20_000

# Windows that are predicted at once.
BATCH_WINDOWS = 256

UNKNOWN = "und"


@dataclass
class Network:
    languages: list[str]
    filters: dict[int, np.ndarray]  # by width: (width, 256, FILTERS)
    bias: dict[int, np.ndarray]
    out: np.ndarray  # (features, languages)
    out_bias: np.ndarray
    pairs: dict[tuple[int, int], np.ndarray] = field(default_factory=dict)

    def prepare(self) -> Network:
        """Adds up the weights of byte pairs, for prediction."""
        for width, w in self.filters.items():
            for j in range(0, width - 1, 2):
                self.pairs[width, j] = (w[j][:, None] + w[j + 1][None, :]).reshape(65_536, FILTERS)
        return self

    def pooled(self, windows: np.ndarray) -> np.ndarray:
        """Features of windows given as columns of bytes."""
        codes = windows[:-1].astype(np.int32) << 8 | windows[1:]
        out = []
        for width in self.filters:
            n = len(windows) - width + 1
            answer = self.pairs[width, 0][codes[:n]]
            for j in range(2, width - 1, 2):
                answer += self.pairs[width, j][codes[j : j + n]]
            if width % 2:
                answer += self.filters[width][width - 1][windows[width - 1 :]]
            out.append(np.maximum(answer.max(axis=0) + self.bias[width], 0))
        return np.concatenate(out, axis=1)

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        z = features @ self.out + self.out_bias
        z = np.exp(z - z.max(axis=1, keepdims=True))
        return z / z.sum(axis=1, keepdims=True)


def train(windows: np.ndarray, labels: list[str], epochs: int = 6, seed: int = 7) -> Network:
    """Fits a network to rows of ``WINDOW`` bytes and their languages, by Adam."""
    rng = np.random.default_rng(seed)
    languages = sorted(set(labels))
    truth = np.searchsorted(languages, labels)
    params = {f"w{w}": rng.normal(0, 0.1, (w, 256, FILTERS)).astype(np.float32) for w in WIDTHS}
    params |= {f"b{w}": np.zeros(FILTERS, np.float32) for w in WIDTHS}
    params["out"] = rng.normal(0, 0.1, (FILTERS * len(WIDTHS), len(languages))).astype(np.float32)
    params["out_bias"] = np.zeros(len(languages), np.float32)
    mean = {k: np.zeros_like(p) for k, p in params.items()}
    square = {k: np.zeros_like(p) for k, p in params.items()}
    step = 0
    for _ in range(epochs):
        order = rng.permutation(len(windows))
        for rows in np.array_split(order, max(1, len(order) // 64)):
            text, features, best = windows[rows].T, [], {}
            for w in WIDTHS:
                n = WINDOW - w + 1
                answer = sum(params[f"w{w}"][j][text[j : j + n]] for j in range(w))
                best[w] = answer.argmax(axis=0)
                features.append(np.take_along_axis(answer, best[w][None], axis=0)[0] + params[f"b{w}"])
            raw = np.concatenate(features, axis=1)
            x = np.maximum(raw, 0)
            z = x @ params["out"] + params["out_bias"]
            p = np.exp(z - z.max(axis=1, keepdims=True))
            p /= p.sum(axis=1, keepdims=True)
            p[np.arange(len(rows)), truth[rows]] -= 1
            p /= len(rows)
            grad = {"out": x.T @ p, "out_bias": p.sum(axis=0)}
            back = (p @ params["out"].T) * (raw > 0)
            for i, w in enumerate(WIDTHS):
                part = back[:, i * FILTERS : (i + 1) * FILTERS]
                grad[f"b{w}"] = part.sum(axis=0)
                grad[f"w{w}"] = np.zeros_like(params[f"w{w}"])
                for j in range(w):
                    seen = text[best[w] + j, np.arange(len(rows))[:, None]]
                    np.add.at(grad[f"w{w}"][j], (seen, np.arange(FILTERS)[None]), part)
            step += 1
            for k, g in grad.items():
                mean[k] += 0.1 * (g - mean[k])
                square[k] += 0.001 * (g * g - square[k])
                scale = np.sqrt(square[k] / (1 - 0.999**step)) + 1e-8
                params[k] -= (0.01 * mean[k] / (1 - 0.9**step) / scale).astype(np.float32)
    return Network(
        languages,
        {w: params[f"w{w}"] for w in WIDTHS},
        {w: params[f"b{w}"] for w in WIDTHS},
        params["out"],
        params["out_bias"],
    )


def _windows(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where the windows of all texts begin and end, and where each text's windows start."""
    size = np.diff(starts)
    n = np.where(size > 0, -(-np.maximum(size - WINDOW, 0) // STEP) + 1, 0)
    row = np.repeat(np.arange(len(size)), n)
    begin = starts[row] + batches.ranges(np.zeros(len(n), np.int64), n) * STEP
    return begin, np.minimum(begin + WINDOW, starts[row + 1]), np.concatenate([[0], np.cumsum(n)])


def _columns(data: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """The bytes of windows, one window in each column, filled up with spaces."""
    at = begin[None, :] + np.arange(WINDOW)[:, None]
    inside = at < end[None, :]
    return np.where(inside, data[np.minimum(at, len(data) - 1)], np.uint8(32))


def predict(network: Network | None, texts: pa.Array) -> tuple[list[str], np.ndarray, np.ndarray]:
    """The language of each whole text, its mean probability over the text's windows, and how well these are recognized.

    The last is the mean probability of each window's own best language, so a
    text may change its language. It is 0 without letters, and 1 for texts
    with letters when there is no network.
    """
    languages, scores, recognized = [], [], []
    for first, last in batches.slices(texts):
        part = texts.slice(first, last - first)
        data, starts = batches.text_bytes(part)
        data = batches.lowered(data)
        letters = batches.sums((data >= 97) & (data <= 122), starts) > 0
        for i in np.flatnonzero(~letters).tolist():
            letters[i] = any(c.isalpha() for c in part[i].as_py() or "")
        if network is None:
            recognized.append(letters.astype(np.float64))
            letters[:] = False
            total = np.zeros((len(part), 1))
        else:
            begin, end, bounds = _windows(data, starts)
            total = np.zeros((len(begin) + 1, len(network.languages) + 1))
            for low in range(0, len(begin), BATCH_WINDOWS):
                to = slice(low, low + BATCH_WINDOWS)
                p = network.probabilities(network.pooled(_columns(data, begin[to], end[to])))
                total[1:][to] = np.column_stack([p, p.max(axis=1)]) * (end[to] - begin[to])[:, None]
            total = np.cumsum(total, axis=0)
            total = (total[bounds[1:]] - total[bounds[:-1]]) / np.maximum(batches.sums(end - begin, bounds), 1)[:, None]
            recognized.append(np.where(letters, total[:, -1], 0.0))
            total = total[:, :-1]
        best = total.argmax(axis=1)
        languages += [network.languages[b] if ok else UNKNOWN for b, ok in zip(best.tolist(), letters.tolist())]
        scores.append(np.where(letters, np.clip(total.max(axis=1), 0, 1), 0.0))
    return languages, np.concatenate(scores or [np.zeros(0)]), np.concatenate(recognized or [np.zeros(0)])


def held_out() -> Column:
    """Whether a document serves only to measure accuracy; never true without a ``doc_id``."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))


def learn(docs: DataFrame) -> Network | None:
    """A network from a bounded sample of the labelled documents that are not held out.

    Each language gives at most ``SAMPLE_PER_LANGUAGE`` documents, chosen by a
    hash. Documents are counted first, so that only about twice as many are
    ranked, however many a language has. The ``SAMPLE`` most frequent languages
    take part. None when no document has both a label and text.
    """
    mix = F.xxhash64("doc_id", "text")
    size = F.length("text")
    piece = F.col("text").substr(F.pmod(mix, F.greatest(size - WINDOW, F.lit(1))).cast("int") + 1, F.lit(WINDOW))
    labelled = docs.where(~held_out() & F.col("lang").isNotNull() & F.col("doc_id").isNotNull() & (size > 0))
    counts = labelled.groupBy("lang").agg(F.count("*").alias("in_language")).orderBy(F.desc("in_language"), "lang")
    share = 2 * SAMPLE_PER_LANGUAGE / F.col("in_language")
    rank = F.row_number().over(Window.partitionBy("lang").orderBy("mix"))
    rows = (
        labelled.select("lang", mix.alias("mix"), piece.alias("piece"))
        .join(F.broadcast(counts.limit(SAMPLE)), "lang")
        .where(F.pmod(F.xxhash64("mix"), F.lit(1 << 40)) < share * (1 << 40))
        .select("lang", "mix", "piece")
        .distinct()
        .withColumn("rank", rank)
        .where(F.col("rank") <= SAMPLE_PER_LANGUAGE)
        .orderBy("rank", "lang", "mix")
        .limit(SAMPLE)
        .select("lang", "piece")
        .collect()
    )
    if not rows:
        return None
    text = [row.piece.encode()[:WINDOW].ljust(WINDOW) for row in rows]
    windows = batches.lowered(np.frombuffer(b"".join(text), np.uint8)).reshape(len(rows), WINDOW)
    return train(windows, [row.lang for row in rows])


def identify(docs: DataFrame) -> DataFrame:
    """The predicted language of every document, learned from its labelled rows.

    ``lang_pred`` is ``und`` with score 0 for null texts and texts without a
    letter, and for every text when there is nothing to learn from.
    """
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(learn(docs))

    def label(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        network = shared.value and shared.value.prepare()
        for part in parts:
            languages, scores, _ = predict(network, part.column(1))
            yield pa.RecordBatch.from_arrays(
                [part.column(0), part.column(2), pa.array(languages, pa.string()), pa.array(scores, pa.float64())],
                names=["doc_id", "held_out", "lang_pred", "score"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text", held_out().alias("held_out")).mapInArrow(
        label, f"doc_id {kind}, held_out boolean, lang_pred string, score double"
    )


def in_known_language(docs: DataFrame, least_score: float = 0.5) -> DataFrame:
    """The documents whose windows are recognized with ``least_score`` on average, with all their columns.

    They may be in several languages. With nothing to learn from, all
    documents with letters stay.
    """
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(learn(docs))
    column = docs.columns.index("text")

    def keep(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        network = shared.value and shared.value.prepare()
        for part in parts:
            *_, recognized = predict(network, part.column(column))
            yield part.filter(pa.array((recognized > 0) & (recognized >= least_score)))

    return docs.mapInArrow(keep, docs.schema)
