"""Vector cosine and headline trigram similarity as Spark column expressions.

Trigrams follow the usual trigram-index convention: the text is lower-cased
and split into runs of letters and digits; each word is padded with two
spaces before and one after; the similarity of two texts is the number of
distinct trigrams they share over the number in either. Accents are kept.

A trigram is stored as one ``bigint`` packing its three code points (21 bits
each), which is exact and lets set intersections run on primitive arrays.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD = r"[\p{L}\p{N}]+"


def pack_trigram(gram: Column) -> Column:
    """Three characters as one exact 63-bit number."""
    utf32 = F.encode(gram, "UTF-32")

    def code_point(i: int) -> Column:
        return F.conv(F.hex(F.substring(utf32, 4 * i + 1, 4)), 16, 10).cast("bigint")

    return F.shiftleft(code_point(0), 42).bitwiseOR(F.shiftleft(code_point(1), 21)).bitwiseOR(
        code_point(2)
    )


def trigram_strings(text: Column) -> Column:
    """Distinct padded trigrams of a text as strings; empty for a null or wordless text."""
    words = F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(WORD), 0)
    padded = F.transform(words, lambda w: F.concat(F.lit("  "), w, F.lit(" ")))
    grams = F.transform(
        padded,
        lambda p: F.transform(
            F.sequence(F.lit(1), F.length(p) - 2), lambda i: F.substring(p, i, 3)
        ),
    )
    return F.array_distinct(F.flatten(grams))


def trigram_set(text: Column) -> Column:
    """Distinct trigrams of a text, packed and sorted."""
    return F.sort_array(F.transform(trigram_strings(text), pack_trigram))


def trigram_similarity(a: Column, b: Column) -> Column:
    """Shared over total distinct trigrams of two precomputed sets; 0 when both are empty."""
    shared = F.size(F.array_intersect(a, b))
    union = F.size(a) + F.size(b) - shared
    return F.when(union == 0, F.lit(0.0)).otherwise(shared.cast("double") / union)


def as_double_vector(vec: Column) -> Column:
    return F.transform(vec, lambda x: x.cast("double"))


def vector_norm(vec: Column) -> Column:
    """Euclidean norm in double; null for a null vector or one holding a null."""
    squares = F.aggregate(as_double_vector(vec), F.lit(0.0), lambda acc, x: acc + x * x)
    return F.sqrt(squares)


def dot(a: Column, b: Column) -> Column:
    """Dot product of two double vectors of equal length."""
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda acc, x: acc + x)


def cosine(a: Column, a_norm: Column, b: Column, b_norm: Column) -> Column:
    """Dot over the product of norms; null when a vector is null, zero or of another length.

    ``a`` and ``b`` are double vectors (see :func:`as_double_vector`),
    converted once per row rather than once per pair.
    """
    valid = (
        a.isNotNull()
        & b.isNotNull()
        & (F.size(a) == F.size(b))
        & (a_norm > 0)
        & (b_norm > 0)
    )
    return F.when(valid, dot(a, b) / (a_norm * b_norm))
