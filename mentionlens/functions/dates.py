"""Date and time Column helpers.

All timestamps are ``TIMESTAMP_NTZ`` holding wall-clock UTC, so none of these
depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_TIMESTAMP_TEXT = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"


def parse_published_text(text: Column) -> Column:
    """First 19 characters with 'T' made a space, read as a timestamp; NULL if unreadable.

    Handles the 'Z', '.000Z' and '+00:00' suffixes by dropping them; text that
    is not a real calendar time (wrong shape, month 13, February 30) is NULL.
    """
    head = F.regexp_replace(F.substring(text, 1, 19), "T", " ")
    return F.when(head.rlike(_TIMESTAMP_TEXT), head.try_cast("timestamp_ntz"))


def iso_utc_text(ts: Column) -> Column:
    """Format as yyyy-MM-dd'T'HH:mm:ss'Z' with whole seconds."""
    return F.concat(F.replace(F.substring(ts.cast("timestamp_ntz").cast("string"), 1, 19), F.lit(" "), F.lit("T")), F.lit("Z"))


def hours_between(start: Column, end: Column) -> Column:
    """Hours from ``start`` to ``end`` as a double (negative if ``end`` is earlier)."""
    return F.timestamp_diff("MICROSECOND", start, end).cast("double") / F.lit(3_600_000_000.0)


def day_of_week_from_sunday(ts: Column) -> Column:
    """0 = Sunday .. 6 = Saturday."""
    return F.dayofweek(ts) - F.lit(1)


def date_key(date: Column) -> Column:
    """YYYYMMDD integer key of a date."""
    return F.date_format(date, "yyyyMMdd").cast("int")
