"""Compact times, stop-id pieces and delays as native column expressions.

Feeds write times as ``yyMMddHHmm`` text with no zone.  A compact time is
valid when it is exactly ten digits forming a real wall-clock time in the
years 2000-2099; anything else reads as NULL.  Values are built with
``try_make_timestamp_ntz`` so a session time zone, a daylight-saving gap or
ANSI casting can never shift or reject them.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

COMPACT_TIME_PATTERN = r"^[0-9]{10}\z"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def blank_to_null(col: Column | str) -> Column:
    """Attributes stored as the empty string read as NULL."""
    c = _c(col)
    return F.nullif(c, F.lit(""))


def compact_time(col: Column | str) -> Column:
    """Parse ``yyMMddHHmm`` text to ``timestamp_ntz``; invalid text gives NULL."""
    c = _c(col)

    def part(start: int, length: int) -> Column:
        return F.substring(c, start, length).cast("int")

    ts = F.try_make_timestamp_ntz(
        F.lit(2000) + part(1, 2), part(3, 2), part(5, 2), part(7, 2), part(9, 2), F.lit(0)
    )
    return F.when(c.rlike(COMPACT_TIME_PATTERN), ts)


def is_compact_time(col: Column | str) -> Column:
    """True when the text is a valid compact time (never NULL)."""
    return F.coalesce(compact_time(col).isNotNull(), F.lit(False))


def stop_id_pieces(stop_id: Column | str) -> Column:
    """The dash-separated pieces of a stop id (a leading dash gives an empty first piece)."""
    return F.split(_c(stop_id), "-", -1)


def stop_id_time_text(stop_id: Column | str) -> Column:
    """First ten characters of the second-to-last piece; NULL with fewer than three pieces."""
    pieces = stop_id_pieces(stop_id)
    return F.when(
        F.size(pieces) >= 3, F.substring(F.try_element_at(pieces, F.lit(-2)), 1, 10)
    )


def floor_hour(ts: Column) -> Column:
    """Start of the hour of a zone-less time; ``date_trunc`` would pass through the session's time zone.

    Whole hours since year 1 name ``ts`` only once: Spark copies a column's
    expression to every place that names it, and parsing a time is costly.
    """
    start = F.lit("0001-01-01").cast("timestamp_ntz")
    return start + (ts - start).cast("interval hour")


def clock_text(ts: Column) -> Column:
    """``HHmm`` of a zone-less time, whatever the session's time zone."""
    return F.when(ts.isNotNull(), F.format_string("%02d%02d", F.hour(ts), F.minute(ts)))


def stop_id_hour(stop_id: Column | str) -> Column:
    """The trip-start time inside a stop id, floored to the hour."""
    return floor_hour(compact_time(stop_id_time_text(stop_id)))


def trip_of(stop_id: Column | str) -> Column:
    """Stop id without its last piece; NULL with fewer than three pieces."""
    c = _c(stop_id)
    return F.when(F.size(stop_id_pieces(c)) >= 3, F.regexp_extract(c, r"^(.*)-[^-]*$", 1))


def minutes_between(start: Column, end: Column) -> Column:
    """Signed whole minutes between two zone-less times as a double; NULL if either is NULL.

    The difference is taken on the clock, so a change to or from summer time
    in the session's zone does not count.
    """
    return (end - start).cast("interval minute").cast("bigint").cast("double")


def delay_minutes(planned: Column | str, actual: Column | str) -> Column:
    """Actual minus planned compact time in minutes; NULL unless both are valid."""
    return minutes_between(compact_time(planned), compact_time(actual))


def digits_delay(start: Column | str, end: Column | str) -> Column:
    """Subtract two compact times as plain integers and divide by 60.

    This is the historical "message delay" of the daily delay report: it reads
    ``yyMMddHHmm`` as a number, so 07:58 to 08:01 gives 43/60.  Non-numeric
    text gives NULL.
    """
    return (_c(end).try_cast("long") - _c(start).try_cast("long")) / F.lit(60.0)


def message_delay(start: Column | str, end: Column | str, mode: str = "digits") -> Column:
    """Delay between a planned time and a message time in the chosen mode."""
    if mode == "digits":
        return digits_delay(start, end)
    if mode == "minutes":
        return delay_minutes(start, end)
    raise ValueError(f"unknown delay mode {mode!r}; use 'digits' or 'minutes'")


def compact_day(col: Column | str) -> Column:
    """Characters 1-6 (``yyMMdd``) of a compact time."""
    return F.substring(_c(col), 1, 6)


def compact_hour(col: Column | str) -> Column:
    """Characters 7-8 of a compact time as an integer; NULL when not a number."""
    return F.substring(_c(col), 7, 2).try_cast("int")


UNKNOWN_DAY = "unknown"


def trip_day(stop_id: Column | str) -> Column:
    """The stop's trip-start day (``yyMMdd`` from its id), or ``unknown``.

    A snapshot's change records concern trips of a few days, so tables keyed
    by stop id are partitioned by this day and a merge rewrites only the days
    it touches.
    """
    text = stop_id_time_text(stop_id)
    return F.coalesce(F.when(compact_time(text).isNotNull(), F.substring(text, 1, 6)), F.lit(UNKNOWN_DAY))
