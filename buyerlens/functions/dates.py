"""Date and time rules shared by every job.

All rules are column expressions, so they stay inside whole-stage code
generation and never leave the JVM. None depends on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java regular expressions; \s is [ \t\n\x0B\f\r].
_EDGE_SPACE = r"^\s+|\s+$"
_DATE_HEAD = r"^\d{4}-\d{2}-\d{2}([T ]|$)"
_EVENT_TIME = r"^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2})(\.\d+)?(\+00:00|Z)?$"
_DATE_ONLY = r"^\d{4}-\d{2}-\d{2}$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_space(c: Column | str) -> Column:
    """Remove white space at both ends (tabs and line breaks included)."""
    return F.regexp_replace(_col(c), _EDGE_SPACE, "")


def parse_date_text(c: Column | str) -> Column:
    """The project's date rule.

    After trimming white space, text that begins with a valid calendar date
    written yyyy-mm-dd, and ends there or continues with 'T' or a space, gives
    that date. Anything else (unknown, empty, dd/mm/yyyy, 2024-02-30) and null
    give null.
    """
    t = strip_space(c)
    return F.when(t.rlike(_DATE_HEAD), F.try_to_date(F.substring(t, 1, 10), "yyyy-MM-dd")).cast("date")


def parse_event_time(c: Column | str) -> Column:
    """UTC instant of an event-time text, or null.

    Accepts yyyy-mm-dd, then 'T' or a space, then HH:MM:SS with an optional
    fraction and an optional +00:00 or Z offset; a bare valid yyyy-mm-dd is
    midnight UTC. The result is a timestamp that does not depend on the
    session time zone.
    """
    t = strip_space(c)
    full = F.concat(
        F.regexp_extract(t, _EVENT_TIME, 1),
        F.lit("T"),
        F.regexp_extract(t, _EVENT_TIME, 2),
        F.regexp_extract(t, _EVENT_TIME, 3),
        F.lit("Z"),
    )
    day = F.concat(t, F.lit("T00:00:00Z"))
    return (
        F.when(t.rlike(_EVENT_TIME), full.try_cast("timestamp"))
        .when(t.rlike(_DATE_ONLY), day.try_cast("timestamp"))
        .cast("timestamp")
    )


def utc_day(ts: Column | str) -> Column:
    """Calendar day of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / F.lit(86_400_000_000)).cast("int"))


def month_start(d: Column | str) -> Column:
    """First day of the calendar month of a date."""
    return F.trunc(_col(d), "month")


def days_between(start: Column | str, end: Column | str) -> Column:
    """Whole days from start to end (negative when end precedes start)."""
    return F.datediff(_col(end), _col(start)).cast("int")
