"""Wall-clock arithmetic on ``timestamp_ntz`` values.

This module avoids ``timestamp_diff``, ``date_trunc`` and ``date_format``. They convert their input
through the session time zone, which shifts timestamps that fall in a daylight-saving gap.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripmart.functions.columns import ColumnOrName, as_column
from tripmart.functions.numbers import or_zero, integer_divide

# Durations in microseconds.
SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def micros_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the number of whole microseconds from ``start`` to ``end``."""
    return integer_divide(
        as_column(end) - as_column(start), F.lit(timedelta(microseconds=1))
    )


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the number of seconds from ``start`` to ``end``, including the fractional part."""
    return micros_between(start, end) / SECOND


def to_micros(timestamp: ColumnOrName) -> Column:
    """Convert a timestamp to epoch microseconds, without time zone conversion."""
    return micros_between(F.expr(_EPOCH), timestamp)


def from_micros(micros: ColumnOrName) -> Column:
    """Convert epoch microseconds to a timestamp. The inverse of :func:`to_micros`."""
    return F.timestamp_add("MICROSECOND", micros, F.expr(_EPOCH))


def date_of(timestamp: ColumnOrName) -> Column:
    """Return the date part of a timestamp."""
    return as_column(timestamp).cast("date")


def month_index(year: ColumnOrName = "year", month: ColumnOrName = "month") -> Column:
    """Return a sequential index in which consecutive calendar months differ by 1."""
    return as_column(year) * 12 + as_column(month) - 1


def to_month_index(timestamp: ColumnOrName) -> Column:
    """Return the :func:`month_index` of a date or timestamp."""
    return month_index(F.year(timestamp), F.month(timestamp))


def month_key(timestamp: ColumnOrName) -> Column:
    """Return a timestamp's month as the integer YYYYMM, or 0 for null. Intended as a partition key."""
    return or_zero(F.year(timestamp) * 100 + F.month(timestamp))


def day_key(timestamp: ColumnOrName) -> Column:
    """Return a timestamp's date as the integer YYYYMMDD, or 0 for null."""
    return month_key(timestamp) * 100 + or_zero(F.day(timestamp))


def first_day_of_month() -> Column:
    """Return the first day of the row's ``year`` and ``month``."""
    return F.make_date("year", "month", F.lit(1))


def month_start() -> Column:
    """Return midnight at the start of the row's ``year`` and ``month``."""
    return first_day_of_month().cast("timestamp_ntz")


def month_end() -> Column:
    """Return 23:59:59 on the last day of the row's ``year`` and ``month``. Fractions of that second fall after it."""
    return F.add_months(first_day_of_month(), 1).cast("timestamp_ntz") - F.lit(
        timedelta(seconds=1)
    )


def in_file_month(timestamp: ColumnOrName) -> Column:
    """Return whether a timestamp falls within the row's ``year`` and ``month``, or null for a null timestamp."""
    return as_column(timestamp).between(month_start(), month_end())
