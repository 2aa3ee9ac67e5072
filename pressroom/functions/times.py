"""Time expressions that give the same answer whatever the session time zone."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F


def ts(value: datetime) -> Column:
    """An instant literal, exact to the microsecond."""
    if value.tzinfo is None:
        value = value.replace(tzinfo=timezone.utc)
    epoch = datetime(1970, 1, 1, tzinfo=timezone.utc)
    delta = value - epoch
    micros = (delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds
    return F.timestamp_micros(F.lit(micros))


def wall_clock(col: Column, zone: str) -> Column:
    """The instant as a zone-free local date-time in ``zone``."""
    return F.convert_timezone(F.current_timezone(), F.lit(zone), col.cast("timestamp_ntz"))


def instant(wall: Column, zone: str) -> Column:
    """The instant at which clocks in ``zone`` show a zone-free date-time."""
    return F.convert_timezone(F.lit(zone), F.current_timezone(), wall).cast("timestamp")


def local_date(col: Column, zone: str) -> Column:
    return F.to_date(wall_clock(col, zone))


def utc_iso_seconds(col: Column) -> Column:
    """'YYYY-MM-DDTHH:MM:SSZ' in UTC."""
    return F.date_format(wall_clock(col, "UTC"), "yyyy-MM-dd'T'HH:mm:ss'Z'")


_RFC822 = r"^\s*(?:[A-Za-z]{3},\s*)?(\d{1,2}\s+[A-Za-z]{3}\s+\d{4}\s+\d{1,2}:\d{2}(?::\d{2})?\s+[+-]\d{4})\s*$"
_ISO_Z = r"^\s*(\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(?:\.\d{1,6})?Z)\s*$"


def parse_feed_date(col: Column) -> Column:
    """RFC 822 dates (weekday optional, numeric offset) or ISO 8601 with Z; else null.

    The weekday is dropped before parsing: it carries no information and the
    month and zone fields fix the instant.
    """
    rfc = F.regexp_extract(col, _RFC822, 1)
    rfc_norm = F.regexp_replace(rfc, r"\s+", " ")
    iso = F.regexp_extract(col, _ISO_Z, 1)
    return F.coalesce(
        F.when(rfc != "", F.try_to_timestamp(rfc_norm, F.lit("d MMM yyyy H:mm:ss Z"))),
        F.when(rfc != "", F.try_to_timestamp(rfc_norm, F.lit("d MMM yyyy H:mm Z"))),
        F.when(iso != "", F.try_to_timestamp(iso, F.lit("yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]X"))),
    )
