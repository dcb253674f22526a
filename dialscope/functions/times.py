"""Arithmetic on timezone-naive timestamps.

Call timestamps have no time zone. Spark's `date_trunc`, `timestamp_diff` and `unix_micros` convert through the
session time zone and shift timestamps that fall in a daylight-saving gap, so this module uses
plain interval arithmetic instead.
"""

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import call_function, expr, when

from dialscope.functions.names import ColumnOrName, as_column

MICROSECOND = timedelta(microseconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
MICROS_PER_SECOND = 1e6

# Earlier than any real timestamp, so that integer division rounds down.
_ORIGIN = "TIMESTAMP_NTZ '0001-01-01 00:00:00'"


def interval_literal(interval: timedelta) -> Column:
    """Convert a timedelta to an interval literal."""
    return expr(f"INTERVAL '{interval.total_seconds():.6f}' SECOND")


def midnight_literal(day: date | str) -> Column:
    """Return the start of `day` as a literal that allows predicate pushdown on timestamp columns."""
    return expr(f"TIMESTAMP_NTZ '{day}'")


def _intervals_between(
    start: ColumnOrName, end: ColumnOrName, interval: timedelta
) -> Column:
    return call_function(
        "div", as_column(end) - as_column(start), interval_literal(interval)
    )


def micros_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the signed microseconds from `start` to `end`."""
    return _intervals_between(start, end, MICROSECOND)


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the signed, fractional seconds from `start` to `end`."""
    return micros_between(start, end) / MICROS_PER_SECOND


def duration(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the fractional seconds from `start` to `end`, or null if either is null or `end` precedes `start`."""
    start, end = as_column(start), as_column(end)
    return when(end >= start, seconds_between(start, end))


def slot_index(timestamp: ColumnOrName, interval: timedelta) -> Column:
    """Return the index of the time bucket of width `interval` that contains `timestamp`."""
    return _intervals_between(expr(_ORIGIN), timestamp, interval)


def slot_start(index: ColumnOrName, interval: timedelta) -> Column:
    """Return the start timestamp of a time bucket, given its index from `slot_index`."""
    return expr(_ORIGIN) + interval_literal(interval) * as_column(index)


def floor_time(timestamp: ColumnOrName, interval: timedelta) -> Column:
    """Truncate `timestamp` to the start of its time bucket, such as the start of the hour."""
    return slot_start(slot_index(timestamp, interval), interval)
