"""Date and timestamp functions that use UTC regardless of the session time zone."""

from __future__ import annotations

from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_format,
    date_from_unix_date,
    expr,
    extract,
    floor,
    lit,
    month,
    timestamp_add,
    trunc,
    unix_micros,
    unix_seconds,
    weekday,
    year,
)

DAY = timedelta(days=1)


def to_microseconds(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)


def time_bucket(timestamp: Column | str, width: timedelta) -> Column:
    """Return a timestamp's bucket index, counted from the Unix epoch. ``width`` is a whole number of seconds."""
    return floor(unix_seconds(timestamp) / width.total_seconds())


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp. A plain cast would use the session time zone."""
    return date_from_unix_date(time_bucket(timestamp, DAY).cast("int"))


def in_utc_date_range(column: str, first_day: date, last_day: date) -> Column:
    """Check that a timestamp falls in the inclusive UTC date range, in a form that allows predicate pushdown."""
    start, end = (
        datetime.combine(day, time.min, UTC) for day in (first_day, last_day + DAY)
    )
    return (col(column) >= start) & (col(column) < end)


def format_utc_timestamp(timestamp: Column | str) -> Column:
    """Format a timestamp in UTC without trailing fractional zeros, e.g. ``2024-03-05 08:00:09.25``."""
    epoch = expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    return timestamp_add("MICROSECOND", unix_micros(timestamp), epoch).cast("string")


def date_key(day: Column | str) -> Column:
    """Convert a date to the yyyyMMdd integer key of the calendar dimension."""
    # Doubles represent these values exactly and avoid the per-row overflow checks of integer arithmetic.
    return (year(day) * 1e4 + month(day) * 1e2 + F.day(day)).try_cast("int")


def month_start(day: Column | str) -> Column:
    return trunc(day, "month")


def month_label(day: Column | str) -> Column:
    """Format a date as year and month, e.g. ``2025-06``."""
    return date_format(day, "yyyy-MM")


def iso_year(day: Column | str) -> Column:
    """Return the ISO week-numbering year of a date."""
    return extract(lit("YEAROFWEEK"), day)


def is_weekend(day: Column | str) -> Column:
    return weekday(day) >= 5
