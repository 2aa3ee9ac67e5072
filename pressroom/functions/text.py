"""Text column expressions: accent folding, white space, whole-word term matching, slugs.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation instead of a Python worker.
"""

from __future__ import annotations

import unicodedata
from html.entities import html5

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Any white space, including no-break and the other Unicode space separators.
WHITESPACE_RUN = r"[\s\p{Z}\x{FEFF}]+"
# A letter or digit, the characters a matched term must not touch.
WORD_CHAR = r"[\p{L}\p{N}]"


def _accent_table() -> tuple[str, str]:
    """Pairs (accented letter, base letter) for the Latin letters that decompose."""
    source, target = [], []
    for code in (*range(0x00C0, 0x0250), *range(0x1E00, 0x1F00)):
        char = chr(code)
        base = unicodedata.normalize("NFD", char)[0]
        if base != char and base.isascii() and base.isalpha():
            source.append(char)
            target.append(base)
    return "".join(source), "".join(target)


_ACCENTED, _PLAIN = _accent_table()


def fold_accents(col: Column) -> Column:
    """Letters lose their diacritics (Latin script), be they part of the letter or combining marks."""
    return F.regexp_replace(F.translate(col, _ACCENTED, _PLAIN), r"\p{Mn}+", "")


def collapse_spaces(col: Column) -> Column:
    """Every run of white space becomes one space; the ends are trimmed."""
    return F.regexp_replace(F.regexp_replace(col, WHITESPACE_RUN, " "), r"^ | $", "")


def fold_for_match(col: Column) -> Column:
    """Lower case, accents removed and white space collapsed, the form terms are matched in."""
    return collapse_spaces(fold_accents(F.lower(col)))


def nullif_empty(col: Column) -> Column:
    return F.when(col != "", col)


def term_pattern(terms: DataFrame, term_col: str = "term") -> Column:
    """One case- and accent-free whole-word regex for all terms, as a scalar subquery.

    The pattern is assembled on the cluster and read once per query, so the
    term list never passes through Python. Term lists are curated vocabularies
    of tens of entries; the pattern grows with them, not with the data.
    """
    folded = fold_for_match(F.col(term_col))
    quoted = F.concat(F.lit(r"\Q"), folded, F.lit(r"\E"))
    pattern = terms.where(folded != "").agg(
        F.when(
            F.count(F.lit(1)) > 0,
            F.concat(
                F.lit(f"(?<!{WORD_CHAR})(?:"),
                F.array_join(F.sort_array(F.collect_set(quoted)), "|"),
                F.lit(f")(?!{WORD_CHAR})"),
            ),
        ).alias("pattern")
    )
    return pattern.scalar()


def matches_any_term(text: Column, pattern: Column) -> Column:
    """True when the folded text holds one of the terms as a whole word.

    A missing term list (no terms) matches nothing.
    """
    return F.coalesce(F.regexp(fold_for_match(text), pattern), F.lit(False))


def slugify(col: Column, max_chars: int) -> Column:
    """Lower case, accents removed, non-alphanumeric runs to '-', trimmed, cut."""
    dashed = F.regexp_replace(fold_accents(F.lower(col)), "[^a-z0-9]+", "-")
    trimmed = F.regexp_replace(dashed, "^-+|-+$", "")
    return F.substring(trimmed, 1, max_chars)


# A named or numeric character reference; two numeric ones that together write one character come first.
_HIGH = r"&#(?:[xX]0*[dD][89abAB][0-9a-fA-F]{2}|0*5(?:5[2-9]|6[0-3])[0-9]{2});"
_LOW = r"&#(?:[xX]0*[dD][c-fC-F][0-9a-fA-F]{2}|0*5(?:6[3-9]|7[0-3])[0-9]{2});"
_REFERENCE = rf"{_HIGH}{_LOW}|&#(?:[xX][0-9a-fA-F]+|[0-9]+);|&[A-Za-z][A-Za-z0-9]*;"

_NAMED = {name: char for name, char in html5.items() if name.endswith(";")}


def _code_point(reference: Column) -> Column:
    """The number in '&#NN;' or '&#xHH;'; null when it is too long for a character."""
    digits = F.regexp_extract(reference, r"&#[xX]?0*([0-9a-fA-F]*);", 1)
    is_hex = F.lower(F.substring(reference, 3, 1)) == "x"
    code = F.when(is_hex, F.conv(digits, 16, 10)).otherwise(digits)
    return F.when(F.length(digits) < 8, F.coalesce(code.try_cast("bigint"), F.lit(0)))


def _character(code: Column) -> Column:
    """The character of a code point; the replacement character for numbers that are none."""
    valid = code.between(1, 0x10FFFF) & ~code.between(0xD800, 0xDFFF)
    safe = F.when(valid, code).otherwise(0xFFFD)
    return F.decode(F.unhex(F.lpad(F.hex(safe), 8, "0")), "UTF-32")


def _decoded(reference: Column) -> Column:
    # one string per side, so that the plan holds two literals instead of thousands
    names = F.split(F.lit(" ".join(_NAMED)), " ")
    chars = F.split(F.lit("\u0001".join(_NAMED.values())), "\u0001")
    named = F.get(chars, F.array_position(names, F.substring(reference, 2, 64)).cast("int") - 1)
    second = F.concat(F.lit("&"), F.substring_index(reference, "&", -1))
    high, low = _code_point(F.concat(F.substring_index(reference, ";", 1), F.lit(";"))), _code_point(second)
    pair = high.between(0xD800, 0xDBFF) & low.between(0xDC00, 0xDFFF)
    joined = _character(F.when(pair, (high - 0xD800) * 0x400 + (low - 0xDC00) + 0x10000).otherwise(0))
    return (
        F.when(~reference.startswith("&#"), F.coalesce(named, reference))
        .when(reference.rlike("^&[^&]*&"), joined)
        .otherwise(_character(F.coalesce(_code_point(reference), F.lit(0))))
    )


def html_unescape(col: Column) -> Column:
    """Decodes every HTML character reference exactly once.

    Numbers that stand for no character give U+FFFD; unknown names stay.
    """

    def rebuilt(found: Column, between: Column) -> Column:
        return F.array_join(
            F.transform(between, lambda part, i: F.concat(part, F.when(i < F.size(found), _decoded(F.get(found, i))).otherwise(""))), ""
        )

    found = F.regexp_extract_all(col, F.lit(_REFERENCE), F.lit(0))
    decoded = F.transform(F.array(found), lambda f: rebuilt(f, F.split(col, _REFERENCE, -1)))[0]
    return F.when(col.contains("&"), decoded).otherwise(col)


def xml_escape(col: Column) -> Column:
    """Escape for XML text: '&' first, then <, >, double and single quote."""
    out = F.replace(col, F.lit("&"), F.lit("&amp;"))
    for char, entity in (("<", "&lt;"), (">", "&gt;"), ('"', "&quot;"), ("'", "&apos;")):
        out = F.replace(out, F.lit(char), F.lit(entity))
    return out


def first_chars(col: Column, n: int) -> Column:
    """The first n code points; null stays null."""
    return F.substring(col, 1, n)
