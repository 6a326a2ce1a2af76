"""Timestamp parsing for feed payloads."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_PLAIN = r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(Z|[+-]\d{2}:\d{2})?\z"
_ISO_PATTERN = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX"


def parse_feed_time(text: Column) -> Column:
    """ISO-8601 text to a UTC timestamp.

    Text with 'Z' or an offset is converted to UTC; text without an offset is
    taken as UTC whatever the session time zone; anything else gives null.
    """
    iso = F.regexp_replace(text, r"^(\d{4}-\d{2}-\d{2}) ", "$1T")
    # ISO 8601 lets seconds go, and the colon or the minutes of an offset
    iso = F.regexp_replace(iso, r"^([^T]+T\d{2}:\d{2})(?=$|Z|[+-])", "$1:00")
    iso = F.regexp_replace(iso, r"(T.*[+-]\d{2})(\d{2})$", "$1:$2")
    iso = F.regexp_replace(iso, r"(T[^+-]*[+-]\d{2})$", "$1:00")
    with_zone = F.when(iso.rlike(r"(Z|[+-]\d{2}:\d{2})$"), iso).otherwise(F.concat(iso, F.lit("Z")))
    # nearly all texts have this form, which a cast reads much faster
    plain = F.when(F.length(text) == 19, F.concat(text, F.lit("Z"))).otherwise(text).try_cast("timestamp")
    return F.when(text.rlike(_PLAIN), plain).otherwise(F.try_to_timestamp(with_zone, F.lit(_ISO_PATTERN)))
