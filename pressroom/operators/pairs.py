"""Exact similarity joins: pairs of rows whose vectors or headlines are close.

The match condition, ``cosine >= s or trigram >= t``, has no equality key.
It is split into two exact candidate searches whose union is then scored
with the column expressions of :mod:`pressroom.functions.similarity`:

* **cosine** - a blocked matrix product: normalised blocks of vectors are
  multiplied with numpy, chunk by chunk (:func:`block_scores`).
* **trigrams** - an exact prefix filter (Bayardo et al., 2007). Trigrams are
  ordered rarest first; two sets with Jaccard >= t share a trigram among the
  first ``|x| - ceil(t |x|) + 1`` of each, so an equi-join on those prefix
  trigrams finds every title match, while rare trigrams keep it selective.
  Repeated headlines take part once.

Where only the best match of each row is asked for, no pairs are listed:
tiles of rows are scored against each other (:func:`across_tiles`), and each row
keeps its closest matches (:func:`closest_pairs`).

Norms and trigram sets are computed once per row, and long text never
enters a join.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pressroom.config import Settings
from pressroom.functions.similarity import (
    as_double_vector,
    cosine,
    trigram_set,
    trigram_similarity,
    vector_norm,
)
from pressroom.sources.store import materialize

# Candidates are kept a hair below the threshold and rechecked exactly in
# Spark, so float rounding in the matrix product never loses a pair.
_COSINE_MARGIN = 1e-9
# Rows of the left block multiplied at once (bounds the score matrix).
_CHUNK = 2048


def pair_side(df: DataFrame, prefix: str, id_col: str, vec_col: str | None,
              title_col: str | None, *extra: str) -> DataFrame:
    """Project one side to ``{prefix}_id``, vector, norm and trigram set."""
    vec = F.col(vec_col) if vec_col else F.lit(None).cast("array<float>")
    title = F.col(title_col) if title_col else F.lit(None).cast("string")
    return df.select(
        F.col(id_col).alias(f"{prefix}_id"),
        as_double_vector(vec).alias(f"{prefix}_vec"),
        vector_norm(vec).alias(f"{prefix}_norm"),
        trigram_set(title).alias(f"{prefix}_tri"),
        *[F.col(c).alias(f"{prefix}_{c}") for c in extra],
    )


def pair_sim(left: str = "l", right: str = "r") -> Column:
    return cosine(
        F.col(f"{left}_vec"), F.col(f"{left}_norm"), F.col(f"{right}_vec"), F.col(f"{right}_norm")
    )


def pair_trg(left: str = "l", right: str = "r") -> Column:
    return trigram_similarity(F.col(f"{left}_tri"), F.col(f"{right}_tri"))


# ------------------------------------------------------------------ cosine


def block_scores(sim_min: float):
    """The per-tile-pair kernel: normalised blocks, chunked product, threshold."""

    def kernel(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        empty = pd.DataFrame({"l_id": pd.Series([], dtype=object),
                              "r_id": pd.Series([], dtype=object)})
        if left.empty or right.empty:
            return empty
        lv = np.vstack(left["v"].to_numpy()).astype(np.float64)
        rv = np.vstack(right["v"].to_numpy()).astype(np.float64)
        lv /= np.linalg.norm(lv, axis=1, keepdims=True)
        rv /= np.linalg.norm(rv, axis=1, keepdims=True)
        lids, rids = left["id"].to_numpy(), right["id"].to_numpy()
        out_l, out_r = [], []
        for start in range(0, len(lv), _CHUNK):
            scores = lv[start:start + _CHUNK] @ rv.T
            li, ri = np.nonzero(scores >= sim_min - _COSINE_MARGIN)
            out_l.append(lids[start + li])
            out_r.append(rids[ri])
        if not out_l:
            return empty
        return pd.DataFrame({"l_id": np.concatenate(out_l), "r_id": np.concatenate(out_r)})

    return kernel


# ------------------------------------------------------------------ trigrams


def prefix_length(n: Column, t: float) -> Column:
    """Prefix size that guarantees a shared trigram for Jaccard >= t (never too short)."""
    return n - F.ceil(F.lit(t) * n - F.lit(1e-9)) + 1


def prefix_tokens(side: DataFrame, prefix: str, freq: DataFrame, t: float, *extra: str) -> DataFrame:
    toks = side.select(
        F.col(f"{prefix}_id").alias("id"),
        F.explode(f"{prefix}_tri").alias("tok"),
        F.size(f"{prefix}_tri").alias("n"),
        *[F.col(f"{prefix}_{c}").alias(c) for c in extra],
    )
    ordered = toks.join(freq, "tok").groupBy("id", "n", *extra).agg(
        F.sort_array(F.collect_list(F.struct("df", "tok"))).alias("s")
    )
    return ordered.select(
        "id",
        "n",
        *extra,
        F.explode(F.slice(F.transform("s", lambda x: x["tok"]), 1, prefix_length(F.col("n"), t))).alias("tok"),
    )


def title_candidates(left: DataFrame, right: DataFrame, settings: Settings, trg_min: float,
                     self_join: bool = False) -> DataFrame:
    """Every pair (l_id, r_id) whose trigram Jaccard can reach ``trg_min``.

    Adaptive execution broadcasts the frequency table where its size allows.
    """
    sides = left.select(F.col("l_tri").alias("tri")) if self_join else left.select(
        F.col("l_tri").alias("tri")).unionByName(right.select(F.col("r_tri").alias("tri")))
    freq = sides.select(F.explode("tri").alias("tok")).groupBy("tok").agg(
        F.count(F.lit(1)).alias("df")
    )
    lp = prefix_tokens(left, "l", freq, trg_min).select(
        F.col("id").alias("l_id"), F.col("n").alias("l_n"), "tok")
    rp = prefix_tokens(right, "r", freq, trg_min).select(
        F.col("id").alias("r_id"), F.col("n").alias("r_n"), "tok")
    # size filter: Jaccard >= t needs t * |y| <= |x| <= |y| / t
    sizes_fit = (F.col("l_n") >= F.lit(trg_min) * F.col("r_n") - 1e-9) & (
        F.col("r_n") >= F.lit(trg_min) * F.col("l_n") - 1e-9
    )
    pairs = lp.join(rp, "tok").where(sizes_fit).select("l_id", "r_id")
    if self_join:
        pairs = pairs.where(F.col("l_id") != F.col("r_id")).select(
            F.least("l_id", "r_id").alias("l_id"), F.greatest("l_id", "r_id").alias("r_id")
        )
    return pairs


def _headline_key(prefix: str) -> Column:
    """The same for all headlines with the same trigrams."""
    return F.md5(F.concat_ws(",", F.col(f"{prefix}_tri").cast("array<string>")))


def _headlines(side: DataFrame, prefix: str) -> DataFrame:
    """Every headline of a side once, under its key as ``_id``."""
    keyed = side.where(F.size(f"{prefix}_tri") > 0).select(_headline_key(prefix).alias(f"{prefix}_id"), f"{prefix}_tri")
    return keyed.groupBy(f"{prefix}_id").agg(F.first(f"{prefix}_tri").alias(f"{prefix}_tri"))


def title_matches(left: DataFrame, right: DataFrame, settings: Settings, trg_min: float,
                  self_join: bool = False) -> DataFrame:
    """Pairs (l_id, r_id) whose trigram similarity reaches ``trg_min``, exactly.

    Headlines that many rows repeat are compared once; each match then stands
    for the rows that have the two headlines. In a self join each unordered
    pair comes once, oriented ``l_id < r_id``.
    """
    lh = _headlines(left, "l")
    rh = lh.withColumnsRenamed({"l_id": "r_id", "l_tri": "r_tri"}) if self_join else _headlines(right, "r")
    alike = title_candidates(lh, rh, settings, trg_min, self_join).distinct()
    alike = alike.join(lh, "l_id").join(rh, "r_id").where(pair_trg() >= trg_min)
    alike = alike.select(F.col("l_id").alias("l_key"), F.col("r_id").alias("r_key"))
    if self_join:
        alike = alike.unionByName(lh.select(F.col("l_id").alias("l_key"), F.col("l_id").alias("r_key")))
    pairs = alike.join(left.select("l_id", _headline_key("l").alias("l_key")), "l_key").join(
        right.select("r_id", _headline_key("r").alias("r_key")), "r_key"
    )
    if self_join:
        once = (F.col("l_key") != F.col("r_key")) | (F.col("l_id") < F.col("r_id"))
        return pairs.where(once).select(F.least("l_id", "r_id").alias("l_id"), F.greatest("l_id", "r_id").alias("r_id"))
    return pairs.select("l_id", "r_id")


# ------------------------------------------------------------------ scoring


def score_candidates(candidates: DataFrame, left: DataFrame, right: DataFrame,
                     sim_min: float, trg_min: float) -> DataFrame:
    """Exact cosine and trigram score of candidate pairs; keeps the qualifying ones."""
    scored = candidates.distinct().join(left, "l_id").join(right, "r_id")
    extra = [c for c in scored.columns if c.startswith(("l_", "r_"))
             and c.split("_", 1)[1] not in ("id", "vec", "norm", "tri")]
    out = scored.select("l_id", "r_id", pair_sim().alias("sim"), pair_trg().alias("trg"), *extra)
    return out.where((F.col("sim") >= sim_min) | (F.col("trg") >= trg_min))


def best_pairs(left: DataFrame, right: DataFrame, settings: Settings, sim_min: float, trg_min: float) -> DataFrame:
    """Pairs (l_id, r_id, sim, trg) with ``sim >= sim_min or trg >= trg_min`` that can be the best of their left row.

    ``left`` and ``right`` come from :func:`pair_side` with prefixes ``l`` and
    ``r``. The best pair has the largest of its two scores. A null cosine never
    qualifies; the title still can. Both sides are computed once into a
    checkpoint, since every branch below reads them.
    """
    left, right = materialize(left), materialize(right)
    return score_candidates(closest_pairs(left, right, sim_min, trg_min), left, right, sim_min, trg_min)


def closest_pairs(left: DataFrame, right: DataFrame, sim_min: float, trg_min: float, met=None) -> DataFrame:
    """Pairs (l_id, r_id) that can be the best qualifying one of their left row, from every pair of tiles.

    Many headlines follow the same pattern, so the pairs that qualify grow with
    the product of both sides. Each left row keeps only its closest ones.
    ``met`` may narrow down which pairs can qualify by their cosine: it gets the
    vectors of two tiles and the places of pairs, and returns a boolean for each.
    """

    def rows_of(side: DataFrame, prefix: str) -> DataFrame:
        named = side.select(*[F.col(f"{prefix}_{c}").alias(c) for c in ("id", "vec", "norm", "tri")])
        return named.withColumn("dim", F.coalesce(F.size("vec"), F.lit(-1)))

    def kernel(lt: pd.DataFrame, rt: pd.DataFrame) -> pd.DataFrame:
        # in order of id: of equal title scores the first one wins
        rt = rt.sort_values("id", ignore_index=True)
        found = []
        for start in range(0, len(rt), TILE_STEP):
            part = rt.iloc[start:start + TILE_STEP]
            li, ri, score = _closest(lt, part, sim_min, trg_min, met)
            found.append(pd.DataFrame({"l_id": lt["id"].to_numpy()[li], "r_id": part["id"].to_numpy()[ri], "score": score}))
        pairs = pd.concat(found, ignore_index=True)
        return pairs[pairs["score"] >= pairs.groupby("l_id")["score"].transform("max") - 2 * _COSINE_MARGIN]

    found = across_tiles(rows_of(left, "l"), rows_of(right, "r"), "id", kernel, "l_id string, r_id string, score double")
    best = F.max("score").over(Window.partitionBy("l_id"))
    return found.withColumn("best", best).where(F.col("score") >= F.col("best") - 2 * _COSINE_MARGIN).select("l_id", "r_id")


def _closest(left: pd.DataFrame, right: pd.DataFrame, sim_min: float, trg_min: float, met) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    # a title score below both thresholds never decides
    trg, sim = _title_scores(left, right, min(sim_min, trg_min)), _exact_cosines(left, right, sim_min)
    close = sim >= sim_min
    if met is not None:
        li, ri = np.nonzero(close)
        close[li, ri] = met(left["vec"], right["vec"], li, ri)
    score = np.where(close | (trg >= trg_min), np.fmax(sim, trg), -1.0)
    best = np.maximum(score.max(axis=1, keepdims=True), 0.0) - _COSINE_MARGIN
    tied = (score >= best) & (score > 0)
    by_vector = sim >= trg - _COSINE_MARGIN
    li, ri = np.nonzero(tied & by_vector)
    by_title = np.where(tied & ~by_vector, trg, -1.0)
    first = by_title.argmax(axis=1)
    rows = np.flatnonzero(by_title[np.arange(len(left)), first] > 0)
    li, ri = np.concatenate([li, rows]), np.concatenate([ri, first[rows]])
    return li, ri, score[li, ri]


# Most rows in a tile, and how many of either side are scored at once.
TILE_ROWS = 16_384
TILE_STEP = 2048


def across_tiles(left: DataFrame, right: DataFrame, key: str, kernel, schema: str, span: str | None = None,
                 before: int = 0, after: int = 0) -> DataFrame:
    """What ``kernel`` finds between the rows of both sides, given as pairs of pandas frames.

    Each side is dealt into tiles once, and a tile is stored as a single value.
    Tasks read the two tiles that they compare, so no row is copied for the
    tiles it meets. With ``span``, the name of a number, tiles hold rows that
    are near in it, and meet only if some right row can be at most ``before``
    below or ``after`` above a left one.
    """
    dealt = materialize(deal(right, math.ceil(right.count() / TILE_ROWS), key, span))
    return meet_tiles(left, dealt, key, kernel, schema, span, before, after)


def deal(side: DataFrame, n: int, key: str, span: str | None = None) -> DataFrame:
    """The rows of a side in ``n`` tiles (tile, low, high), the last two being the range of ``span``."""

    def pack(batches):
        rows = [b for b in batches if b.num_rows]
        if rows:
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, rows[0].schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
                for batch in rows:
                    out.write_batch(batch)
            at = pc.min_max(pa.chunked_array([b.column(span) for b in rows])).as_py() if span else {"min": 0, "max": 0}
            yield pa.RecordBatch.from_pydict({
                "tile": pa.array([sink.getvalue().to_pybytes()], pa.binary()),
                "low": pa.array([at["min"]], pa.int64()), "high": pa.array([at["max"]], pa.int64()),
            })

    n = max(1, n)
    dealt = side.repartitionByRange(n, span, key) if span and n > 1 else side.repartition(n, key)
    return dealt.coalesce(n).mapInArrow(pack, "tile binary, low long, high long")


def meet_tiles(left: DataFrame, dealt: DataFrame, key: str, kernel, schema: str, span: str | None = None,
               before: int = 0, after: int = 0) -> DataFrame:
    """As :func:`across_tiles`, with a right side that is already stored in tiles."""
    rows, n_right = left.count(), max(1, dealt.count())
    # smaller tiles where there would be fewer pairs of them than cores
    cores = left.sparkSession.sparkContext.defaultParallelism
    n_left = max(1, math.ceil(rows / TILE_ROWS), min(rows // 256, math.ceil(cores / n_right)))

    def meet(frames):
        for frame in frames:
            for one, other in zip(frame["l"], frame["r"]):
                lt, rt = (pa.ipc.open_stream(rows).read_all().to_pandas() for rows in (one, other))
                lt = lt.sort_values(span or key, ignore_index=True)
                for start in range(0, len(lt), TILE_STEP):
                    yield kernel(lt.iloc[start:start + TILE_STEP], rt)

    tiles = deal(left, n_left, key, span)
    lt, rt = ((materialize(tiles) if n_right > 1 else tiles).toDF("l", "l_low", "l_high"), dealt.toDF("r", "r_low", "r_high"))
    pairs = lt.hint("shuffle_replicate_nl").crossJoin(rt)
    if span:
        pairs = pairs.where((F.col("r_high") >= F.col("l_low") - before) & (F.col("r_low") <= F.col("l_high") + after))
    return pairs.select("l", "r").mapInPandas(meet, schema)


def _exact_cosines(left: pd.DataFrame, right: pd.DataFrame, sim_min: float) -> np.ndarray:
    """As :func:`_tile_cosines`; scores next to ``sim_min`` are summed in the order of :func:`cosine`."""
    out = _tile_cosines(left, right)
    li, ri = np.nonzero(np.abs(out - sim_min) <= _COSINE_MARGIN)
    lv, rv = left["vec"].to_numpy(), right["vec"].to_numpy()
    ln, rn = left["norm"].to_numpy(), right["norm"].to_numpy()
    for i, j in zip(li, ri):
        out[i, j] = np.cumsum(lv[i] * rv[j])[-1] / (ln[i] * rn[j])
    return out


def tile_matches(left: pd.DataFrame, right: pd.DataFrame, sim_min: float, trg_min: float) -> np.ndarray:
    """Which rows of two tiles have similar headlines or close vectors."""
    alike = _title_scores(left, right, trg_min) >= trg_min
    if set(left["dim"]) & set(right["dim"]) - {-1, 0}:
        alike |= _exact_cosines(left, right, sim_min) >= sim_min
    return alike


# Trigrams are counted in so many buckets to tell which headlines may be similar.
_BUCKETS = 256
# Pairs of headlines whose trigrams are compared at once.
_TITLE_PAIRS = 100_000


def _title_scores(left: pd.DataFrame, right: pd.DataFrame, at_least: float) -> np.ndarray:
    """As :func:`_tile_trigrams` for pairs that reach ``at_least``; others may get 0.

    Two headlines share at most the product of their counts in each bucket.
    Only pairs that could share enough by that are compared trigram by trigram.
    """
    out = np.zeros((len(left), len(right)))
    sizes = [side["tri"].map(len).to_numpy(dtype=np.int64) for side in (left, right)]
    if not (sizes[0].any() and sizes[1].any()):
        return out
    grams = [np.concatenate(side["tri"].to_list()).astype(np.int64) for side in (left, right)]
    rows = [np.repeat(np.arange(len(n)), n) for n in sizes]

    def counts(row: np.ndarray, gram: np.ndarray, n: int) -> np.ndarray:
        mixed = (gram.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(32)
        bucket = (mixed % np.uint64(_BUCKETS)).astype(np.int64)
        return np.bincount(row * _BUCKETS + bucket, minlength=n * _BUCKETS).reshape(n, _BUCKETS).astype(np.float32)

    most = counts(rows[0], grams[0], len(left)) @ counts(rows[1], grams[1], len(right)).T
    # a similarity of t takes t / (1 + t) of both sizes together
    share = max(at_least, 0) / (1 + max(at_least, 0))
    needed = [np.where(n > 0, share * n - 0.01, np.inf).astype(np.float32) for n in sizes]
    li, ri = np.nonzero(most >= np.add.outer(*needed))

    known = np.unique(grams[0])
    has = np.zeros((len(left), len(known) + 1), dtype=bool)
    has[rows[0], np.searchsorted(known, grams[0])] = True
    place = np.searchsorted(known, grams[1])
    # trigrams of the right side only stand in the last column, which is empty
    place[known[np.minimum(place, len(known) - 1)] != grams[1]] = len(known)
    begin = np.cumsum(sizes[1]) - sizes[1]
    for start in range(0, len(li), _TITLE_PAIRS):
        one, other = li[start:start + _TITLE_PAIRS], ri[start:start + _TITLE_PAIRS]
        n = sizes[1][other]
        first = np.cumsum(n) - n
        at = np.arange(n.sum()) + np.repeat(begin[other] - first, n)
        shared = np.add.reduceat(has[np.repeat(one, n), place[at]], first, dtype=np.int64)
        out[one, other] = shared / (sizes[0][one] + n - shared)
    return out


# Rows in a tile of the all-pairs work: a task holds the scores of two tiles, their square.
_PAIR_TILE = 1000
# Trigrams compared at once (bounds the incidence matrices).
_PAIR_TRIGRAMS = 4096


def _tile_cosines(left: pd.DataFrame, right: pd.DataFrame) -> np.ndarray:
    """Cosine of every row of one tile with every row of another; NaN where there is none."""
    out = np.full((len(left), len(right)), np.nan)
    for dim in set(left["dim"]) & set(right["dim"]):
        li = np.flatnonzero((left["dim"] == dim) & (left["norm"] > 0))
        ri = np.flatnonzero((right["dim"] == dim) & (right["norm"] > 0))
        if dim > 0 and len(li) and len(ri):
            dots = np.vstack(left["vec"].to_numpy()[li]) @ np.vstack(right["vec"].to_numpy()[ri]).T
            out[np.ix_(li, ri)] = dots / np.outer(left["norm"].to_numpy()[li], right["norm"].to_numpy()[ri])
    return out


def _tile_trigrams(left: pd.DataFrame, right: pd.DataFrame) -> np.ndarray:
    """Trigram similarity of every row of one tile with every row of another."""
    sizes = [side["tri"].map(len).to_numpy() for side in (left, right)]
    grams, codes = np.unique(np.concatenate([*left["tri"], *right["tri"]]), return_inverse=True)
    rows = np.repeat(np.arange(len(left) + len(right)), np.concatenate(sizes))
    shared = np.zeros((len(left), len(right)))
    for start in range(0, len(grams), _PAIR_TRIGRAMS):
        here = (codes >= start) & (codes < start + _PAIR_TRIGRAMS)
        has = np.zeros((len(left) + len(right), min(_PAIR_TRIGRAMS, len(grams) - start)), dtype=np.float32)
        has[rows[here], codes[here] - start] = 1
        shared += has[:len(left)] @ has[len(left):].T
    either = np.add.outer(*sizes) - shared
    return np.divide(shared, either, out=np.zeros_like(shared), where=either > 0)


def _tile_pairs(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
    """The scored pairs of two tiles, or of one with itself, each once."""
    if left.empty or right.empty:
        return pd.DataFrame({"a_id": [], "b_id": [], "sim": [], "trg": []}).astype({"a_id": object, "b_id": object})
    same_tile = left["lt"].iloc[0] == right["rt"].iloc[0]
    # in order of id, so that the same tiles give the same scores to the last bit
    left, right = (side.sort_values("id", ignore_index=True) for side in (left, right))
    ids, place = np.unique(np.concatenate([left["id"], right["id"]]), return_inverse=True)
    lp, rp = place[:len(left)], place[len(left):]
    li, ri = np.nonzero(np.less.outer(lp, rp) if same_tile else np.not_equal.outer(lp, rp))
    return pd.DataFrame({
        "a_id": ids[np.minimum(lp[li], rp[ri])],
        "b_id": ids[np.maximum(lp[li], rp[ri])],
        "sim": _tile_cosines(left, right)[li, ri],
        "trg": _tile_trigrams(left, right)[li, ri],
    })


def all_pairs(side: DataFrame) -> DataFrame:
    """Every unordered pair of a self join, scored: the calibration workload.

    The output is quadratic by definition; the rows come from a window whose
    size is bounded by the publication rate. Rows are hashed into tiles, and
    each pair of tiles is one group, scored as two matrix products.
    """
    side = materialize(side)
    cores = side.sparkSession.sparkContext.defaultParallelism
    rows = side.count()
    tiles = max(1, math.ceil(rows / _PAIR_TILE), min(rows // 256, math.isqrt(cores) + 1))

    def rows_of(tile: str) -> DataFrame:
        # each side names its own columns: two sides with the very same ones are mixed up when unused ones are pruned
        named = side.select(*[F.col(c).alias(c.split("_", 1)[1]) for c in side.columns])
        return named.select(
            "*", F.coalesce(F.size("vec"), F.lit(-1)).alias("dim"), F.pmod(F.xxhash64("id"), F.lit(tiles)).cast("int").alias(tile)
        )

    left = rows_of("lt").withColumn("rt", F.explode(F.sequence("lt", F.lit(tiles - 1))))
    right = rows_of("rt").withColumn("lt", F.explode(F.sequence(F.lit(0), "rt")))
    return left.groupBy("lt", "rt").cogroup(right.groupBy("lt", "rt")).applyInPandas(
        _tile_pairs, "a_id string, b_id string, sim double, trg double"
    )
