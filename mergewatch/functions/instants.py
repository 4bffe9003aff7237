"""Parsing of the ISO-8601 instants found in API payloads.

The hosting API writes merge times as text such as ``2024-03-01T10:00:00Z``.
A missing, empty or unparsable value means "not merged", so parsing never
fails a job: it gives NULL instead (``try_to_timestamp``), which also keeps
the expression inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO-8601 date-time with optional fraction and a zone (``Z`` or an offset).
ISO_INSTANT_PATTERN = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX"


def parse_instant(text: Column | str) -> Column:
    """Timestamp of an ISO-8601 instant, or NULL for null, '' or bad text.

    The session time zone does not matter because every accepted value carries
    its own zone.
    """
    col = F.col(text) if isinstance(text, str) else text
    return F.try_to_timestamp(col, F.lit(ISO_INSTANT_PATTERN))


def utc_day(ts: Column | str) -> Column:
    """The UTC calendar date of an instant, whatever the session time zone."""
    col = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_seconds(col) / F.lit(86400)).cast("int"))


def utc_month(ts: Column | str) -> Column:
    """The first day of the UTC calendar month of an instant."""
    return F.trunc(utc_day(ts), "month")
