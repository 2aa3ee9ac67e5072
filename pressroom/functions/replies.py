"""Model replies: pick the reply in force per item and stage, and validate its JSON.

A reply is usable when, once trimmed and stripped of one enclosing ``` or
```json fence, it is a JSON object whose fields carry their stated JSON types.
Validation runs on Spark's variant type: ``try_parse_json`` rejects malformed
text without failing the job, and ``schema_of_variant`` tells a JSON boolean
from the string "true".
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pressroom.config import REPLY_FIELDS, REPLY_KEY_FIELD

_FENCED = r"(?s)^```(?:json)?(.*)```$"
_VARIANT_TYPE = {"boolean": ("BOOLEAN",), "string": ("STRING",), "integer": ("BIGINT",)}
_SPARK_TYPE = {"boolean": "boolean", "string": "string", "integer": "bigint"}


def latest_replies(responses: DataFrame, stages: tuple[str, ...] | None = None) -> DataFrame:
    """The reply in force per (news_id, stage): highest attempt, then latest
    received_at, then highest response_id. Adds ``n_replies`` for retry audits.

    A grouped max over a struct: partial aggregation runs before the shuffle,
    so a key with many retries never sends them all to one task.
    """
    src = responses if stages is None else responses.where(F.col("stage").isin(*stages))
    ranked = src.groupBy("news_id", "stage").agg(
        F.max(
            F.struct("attempt", "received_at", "response_id", "response")
        ).alias("top"),
        F.count(F.lit(1)).alias("n_replies"),
    )
    return ranked.select(
        "news_id",
        "stage",
        F.col("top.response_id").alias("response_id"),
        F.col("top.received_at").alias("received_at"),
        F.col("top.response").alias("response"),
        "n_replies",
    )


def unfenced(text: Column) -> Column:
    """Trimmed text with one enclosing code fence removed."""
    trimmed = F.regexp_replace(text, r"^[\s\p{Z}]+|[\s\p{Z}]+$", "")
    return F.when(trimmed.rlike(_FENCED), F.regexp_extract(trimmed, _FENCED, 1)).otherwise(
        trimmed
    )


def parse_reply(text: Column) -> Column:
    """The reply as a variant; null when it is not JSON."""
    return F.try_parse_json(unfenced(text))


def _field(v: Column, name: str) -> Column:
    return F.try_variant_get(v, f"$.{name}", "variant")


def field_type_ok(v: Column, name: str, kind: str, required: bool = False) -> Column:
    """True when the field is absent (unless required) or of the stated JSON type."""
    nullable = kind.endswith("?")
    base = kind.rstrip("?")
    type_name = F.schema_of_variant(_field(v, name))
    allowed = list(_VARIANT_TYPE[base]) + (["VOID"] if nullable else [])
    present_ok = type_name.isin(*allowed)
    if required:
        return F.coalesce(present_ok, F.lit(False))
    return F.coalesce(present_ok, F.lit(True))


def is_usable(v: Column, stage: str) -> Column:
    """JSON object whose present fields have the stated types."""
    ok = F.coalesce(F.schema_of_variant(v).startswith("OBJECT<"), F.lit(False))
    for name, kind in REPLY_FIELDS[stage]:
        ok = ok & field_type_ok(v, name, kind)
    return ok


def field_value(v: Column, name: str, kind: str) -> Column:
    """Typed field value; null when absent or of another JSON type."""
    base = kind.rstrip("?")
    typed = F.try_variant_get(v, f"$.{name}", _SPARK_TYPE[base])
    return F.when(F.schema_of_variant(_field(v, name)).isin(*_VARIANT_TYPE[base]), typed)


def has_decision(v: Column, stage: str) -> Column:
    """JSON object whose deciding field, if present, has its stated type."""
    key = REPLY_KEY_FIELD[stage]
    is_object = F.coalesce(F.schema_of_variant(v).startswith("OBJECT<"), F.lit(False))
    return is_object & field_type_ok(v, key, dict(REPLY_FIELDS[stage])[key])


def parsed_replies(responses: DataFrame, stage: str, decision_only: bool = False) -> DataFrame:
    """Reply in force of one stage with ``usable`` and one typed column per field.

    Field columns are null when the reply is unusable. With ``decision_only``
    the deciding field alone makes a reply usable; others of another type are null.
    """
    latest = latest_replies(responses, (stage,))
    v = parse_reply(F.col("response"))
    out = latest.withColumn("_v", v).withColumn(
        "usable", (has_decision if decision_only else is_usable)(F.col("_v"), stage)
    )
    for name, kind in REPLY_FIELDS[stage]:
        out = out.withColumn(
            name, F.when(F.col("usable"), field_value(F.col("_v"), name, kind))
        )
    return out.drop("_v")
