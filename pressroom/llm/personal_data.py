"""Personal data in whole texts, by column expressions only.

E-mail addresses, IP addresses, card numbers and phone numbers are found by
their form. They also serve as seeds: the two words before a seed are a
lexical pattern, and other identifier-like tokens after the same words are its
instances. Patterns and instances score each other over a few rounds, as in
bootstrapped extraction; the best patterns then discover identifiers of no
known form, such as customer numbers.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pressroom.sources.store import SnapshotWriter, materialize

# What may follow or precede an address character is ruled out first, so that long runs are read once.
_LOCAL = "[A-Za-z0-9._%+-]"
PATTERNS = {
    "email": rf"(?:(?<!{_LOCAL})|\G){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    # a whole run of digits with single separators, if it has 12 to 19 digits
    "card": r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?[0-9]){11,18}+(?![\x20-]?[0-9])",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
KINDS = [*PATTERNS, "id"]

# A phone number that stands right before other digits, which the general form runs together with them.
_PHONE_ALONE = r"\+[0-9]{1,3}[\x20.-]?\(?[0-9]{2,4}\)?[\x20.-]?[0-9]{3,4}[\x20.-]?[0-9]{4}(?![0-9])"

# A token of 6 to 64 visible ASCII characters with a digit among them.
_TOKEN = r"(?<![!-~])(?=[!-~]{0,63}[0-9])[!-~]{6,64}(?![!-~])"

_BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
_VALID_IP = rf"^{_BYTE}(?:\.{_BYTE}){{3}}$"

# Rounds in which patterns and instances score each other.
ROUNDS = 3

# Patterns count from this score on, and with this many trusted instances, whatever the size of the input.
LEAST_SCORE = 0.6
LEAST_INSTANCES = 3

# Lengths are added up in blocks of this many, so that a text with very many matches stays cheap.
_BLOCK = 128


def _let(value: Column, then: Callable[[Column], Column]) -> Column:
    """``then(value)`` with ``value`` worked out once."""
    return F.transform(F.array(value), then)[0]


def _total(values: Column) -> Column:
    return F.aggregate(values, F.lit(0), lambda a, b: a + b)


def _sums_before(values: Column) -> Column:
    """For each place in an array of ints, the sum of what stands before it."""

    def within(blocks: Column) -> Column:
        bases = F.transform(blocks, lambda _, i: _total(F.slice(blocks, F.lit(1), i)))
        return _let(
            bases,
            lambda base: F.transform(
                values,
                lambda _, i: F.get(base, F.floor(i / _BLOCK).cast("int"))
                + _total(F.slice(values, (i - i % _BLOCK + 1).cast("int"), i % _BLOCK)),
            ),
        )

    starts = F.sequence(F.lit(1), F.size(values), F.lit(_BLOCK))
    return _let(F.transform(starts, lambda s: _total(F.slice(values, s, F.lit(_BLOCK)))), within)


def _matches(text: Column, pattern: str) -> Column:
    """Every match from left to right: start, end, value, and the last characters before it."""
    none = F.array().cast("array<struct<start:int,end:int,value:string,before:string>>")

    def located(found: Column, between: Column) -> Column:
        sizes = F.transform(found, lambda v, i: F.length(F.get(between, i)) + F.length(v))
        return _let(
            _sums_before(sizes),
            lambda sums: F.transform(
                found,
                lambda v, i: _let(
                    F.get(sums, i) + F.length(F.get(between, i)),
                    lambda at: F.struct(
                        at.alias("start"),
                        (at + F.length(v)).alias("end"),
                        v.alias("value"),
                        F.substring_index(F.get(between, i), " ", -4).alias("before"),
                    ),
                ),
            ),
        )

    return _let(
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)),
        lambda found: F.when(F.size(found) == 0, none).otherwise(
            _let(F.split(text, pattern, -1), lambda between: located(found, between))
        ),
    )


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(value: Column) -> Column:
    """Whether the digits pass the check sum: from the right, every second one counts double."""
    digits = F.split(F.reverse(_digits(value)), "")
    worth = F.transform(
        F.filter(digits, lambda d: d != ""),
        lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise(d.cast("int") * 2 - F.when(d.cast("int") > 4, 9).otherwise(0)),
    )
    return _total(worth) % 10 == 0


def _valid(kind: str, value: Column) -> Column:
    if kind == "ip":
        return value.rlike(_VALID_IP)
    if kind == "card":
        return F.length(_digits(value)).between(12, 19) & _luhn(value)
    if kind == "phone":
        return F.length(_digits(value)).between(9, 15)
    return F.lit(True)


def _found(text: Column, kind: str) -> Column:
    """Valid matches of a kind; texts without its sign are not searched."""
    sign = {"email": "@", "phone": "+"}.get(kind)
    spans = F.filter(_matches(text, PATTERNS[kind]), lambda m: _valid(kind, m["value"]))
    return F.when(text.contains(sign), spans).otherwise(F.slice(spans, 1, 0)) if sign else spans


def _spans(matches: Column, kind: str) -> Column:
    return F.transform(matches, lambda m: F.struct(m["start"], F.lit(KINDS.index(kind)).alias("kind"), m["end"]))


def _written(spans: Column) -> Column:
    """Spans as kind:start:end, by start and then kind."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(
        F.transform(F.array_sort(spans), lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ","
    )


def _bare(match: Column) -> Column:
    """A token without the punctuation around it."""
    return F.regexp_extract(match["value"], r"^[\"'(<\[]*+(.*?)[\"')>\].,;:!?]*$", 1)


def _context(match: Column) -> Column:
    """The two words before a match in lower case, with what stands between them; empty if there are none."""
    return F.lower(F.regexp_extract(match["before"], r"(\p{L}+[^\p{L}\n]{1,3}\p{L}+[\x20:=#]{1,3})[\"'(<\[]*$", 1))


def _known(value: Column) -> Column:
    """Whether a token by itself is personal data of a known form."""
    whole = [value.rlike(f"^(?:{PATTERNS[kind]})$") & _valid(kind, value) for kind in PATTERNS]
    return whole[0] | whole[1] | whole[2] | whole[3]


def _mentions(text: Column) -> Column:
    """Every seed and every other identifier-like token, with the words before it."""

    def mention(match: Column, value: Column, seed: Column) -> Column:
        return F.struct(_context(match).alias("pattern"), value.alias("value"), seed.alias("seed"), match["start"], match["end"])

    seeds = F.concat(*(F.transform(_found(text, k), lambda m: mention(m, m["value"], F.lit(True))) for k in PATTERNS))

    def with_others(seeds: Column) -> Column:
        # parts of a seed, such as the first digits of a phone number, are no identifiers of their own
        others = F.filter(_matches(text, _TOKEN), lambda m: ~F.exists(seeds, lambda s: (s["start"] < m["end"]) & (s["end"] > m["start"])))
        return F.concat(seeds, F.transform(others, lambda m: _let(_bare(m), lambda value: mention(m, value, _known(value)))))

    return _let(seeds, with_others)


def learn_patterns(mentions: DataFrame) -> DataFrame:
    """The pairs of words that identifiers follow, from rows of ``pattern``, ``value`` and ``seed``."""
    graph = materialize(mentions.groupBy("pattern", "value").agg(F.max("seed").cast("double").alias("seed")))
    trust = graph.withColumn("trust", F.col("seed"))
    for last in [False] * (ROUNDS - 1) + [True]:
        patterns = (
            trust.groupBy("pattern")
            .agg(F.avg("trust").alias("score"), F.sum("trust").alias("support"))
            .where((F.col("score") >= LEAST_SCORE) & (F.col("support") >= LEAST_INSTANCES))
        )
        if last:
            break
        # an instance is doubted only as far as all of its patterns leave doubt
        doubt = F.exp(F.sum(F.log(F.greatest(1 - F.col("score"), F.lit(1e-9)))))
        instances = graph.join(patterns, "pattern").groupBy("value").agg((1 - doubt).alias("found"))
        trust = materialize(
            graph.join(instances, "value", "left").withColumn("trust", F.greatest("seed", F.coalesce("found", F.lit(0.0))))
        ).drop("found")
    return patterns.select("pattern")


def _with_patterns(docs: DataFrame) -> DataFrame:
    """``docs`` as ``d``, with the learned patterns that occur in each text as ``k.patterns``; null if there are none."""
    key = F.xxhash64("text").alias("text_key")
    mentions = docs.select(key, F.explode(_mentions(F.col("text"))).alias("m"))
    mentions = materialize(mentions.select("text_key", "m.pattern", "m.value", "m.seed").where("pattern <> ''"))
    # read back from files, whose size tells Spark whether to broadcast them
    writer = SnapshotWriter(docs.sparkSession)
    patterns = writer.write("identifier_patterns", learn_patterns(mentions))
    # texts that share a key only share patterns that hold everywhere
    known = mentions.join(patterns, "pattern").groupBy("text_key").agg(F.collect_set("pattern").alias("patterns"))
    known = writer.write("identifier_patterns", known)
    return docs.alias("d").join(known.alias("k"), F.xxhash64("d.text") == F.col("k.text_key"), "left")


def _discovered(text: Column, patterns: Column) -> Column:
    """Identifiers beyond the general forms: tokens in a learned context, and forms that other digits touch."""
    tokens = F.filter(
        _matches(text, _TOKEN),
        lambda m: (patterns.isNotNull() & F.array_contains(patterns, _context(m))) | (_bare(m).rlike("^[0-9]{12,19}$") & _luhn(_bare(m))),
    )
    spans = F.transform(
        tokens,
        lambda m: _let(
            m["start"] + F.length(F.regexp_extract(m["value"], r"^[\"'(<\[]*+", 0)),
            lambda at: F.struct(
                at.alias("start"),
                F.when(_bare(m).rlike("^[0-9]{12,19}$") & _luhn(_bare(m)), KINDS.index("card"))
                .otherwise(KINDS.index("id"))
                .alias("kind"),
                (at + F.length(_bare(m))).alias("end"),
            ),
        ),
    )
    phones = _spans(_matches(text, _PHONE_ALONE), "phone")
    return F.when(text.contains("+"), F.concat(spans, phones)).otherwise(spans)


def _places(text: Column, patterns: Column) -> Column:
    """Spans of the general forms by their kind in ``found``, and those discovered beside them in ``more``."""
    base = F.struct(*(_spans(_found(text, k), k).alias(k) for k in PATTERNS))

    def beside(found: Column) -> Column:
        known = F.concat(*(found[k] for k in PATTERNS))
        fresh = _let(
            known,
            lambda known: F.filter(
                _discovered(text, patterns),
                lambda m: ~F.exists(known, lambda b: (b["start"] < m["end"]) & (b["end"] > m["start"])),
            ),
        )
        return F.struct(found.alias("found"), fresh.alias("more"))

    return _let(base, beside)


def _all_spans(places: Column) -> Column:
    return F.concat(*(places["found"][k] for k in PATTERNS), places["more"])


def find_spans(docs: DataFrame) -> DataFrame:
    """Where personal data stands in every text, with all columns in ``docs`` dropped but ``doc_id``.

    ``base_sha256`` digests the spans of the four general forms, ``spans``
    lists them together with the discovered ones. Places count code points.
    A null text counts as empty; repeated rows are reported each.
    """
    found = _with_patterns(docs.select("doc_id", "text")).select("doc_id", F.coalesce("text", F.lit("")).alias("text"), "patterns")
    found = found.select("doc_id", _places(F.col("text"), F.col("patterns")).alias("places"))
    return found.select(
        "doc_id",
        *(F.size(f"places.found.{k}").cast("long").alias(f"n_{k}") for k in PATTERNS),
        F.sha2(_written(F.concat(*(F.col(f"places.found.{k}") for k in PATTERNS))), 256).alias("base_sha256"),
        _written(_all_spans(F.col("places"))).alias("spans"),
    )


def _without(text: Column, spans: Column) -> Column:
    """``text`` with the name of its kind for each span; spans that overlap are replaced together, by the first one's."""
    names = F.array(*(F.lit(f"<{kind}>") for kind in KINDS))

    def replaced(done: Column, span: Column) -> Column:
        between = F.substring(text, done["at"] + 1, span["start"] - done["at"])
        longer = F.concat(done["text"], between, F.get(names, span["kind"]))
        return F.struct(
            F.greatest(done["at"], span["end"]).alias("at"),
            F.when(span["start"] >= done["at"], longer).otherwise(done["text"]).alias("text"),
        )

    return F.aggregate(
        F.array_sort(spans),
        F.struct(F.lit(0).alias("at"), F.lit("").alias("text")),
        replaced,
        lambda done: F.concat(done["text"], F.substring(text, done["at"] + 1, F.length(text))),
    )


def redact(docs: DataFrame) -> DataFrame:
    """The documents with personal data in ``text`` replaced by ``<email>``, ``<phone>``, ``<ip>``, ``<card>`` or ``<id>``.

    These are the places that ``find_spans`` reports. Other columns and null
    texts stay as they are.
    """
    text, patterns = F.col("d.text"), F.col("k.patterns")
    clean = _let(_places(text, patterns), lambda places: _without(text, _all_spans(places)))
    clean = F.when(text.isNotNull(), clean).alias("text")
    return _with_patterns(docs).select(*(clean if c == "text" else F.col(f"d.`{c}`") for c in docs.columns))
