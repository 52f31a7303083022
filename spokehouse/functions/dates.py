"""Date and time expressions. Timestamps are naive UTC, regardless of the session time zone."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    dayofmonth,
    lit,
    month,
    substring,
    when,
    year,
)

UNKNOWN_MONTH = "unknown"


def timestamp_literal(timestamp: datetime | None) -> Column:
    """Return a ``timestamp_ntz`` literal; a plain literal would use the system time zone."""
    return lit(timestamp and timestamp.isoformat(sep=" ")).cast("timestamp_ntz")


def date_literal(value: date) -> Column:
    """Return a date literal."""
    return lit(value.isoformat()).cast("date")


def only_before(value: Column, limit: date) -> Column:
    """Return the date if it is strictly before ``limit``, otherwise null."""
    return when(value < date_literal(limit), value)


def month_label(value: Column) -> Column:
    """Format a date as ``yyyy-MM``, or return ``unknown`` for null."""
    return coalesce(substring(value.cast("string"), 1, 7), lit(UNKNOWN_MONTH))


def month_index(value: Column) -> Column:
    """Return a sequential month index for computing differences in calendar months."""
    return year(value) * 12 + month(value) - 1


def completed_years(start: Column, end: Column) -> Column:
    """Count full years between two dates.

    A 29 February anniversary falls on 1 March in non-leap years.
    """

    def month_day(value: Column) -> Column:
        return month(value) * 100 + dayofmonth(value)

    return year(end) - year(start) - (month_day(end) < month_day(start)).cast("int")
