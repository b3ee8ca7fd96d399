"""Expressions for dates, date keys (yyyyMMdd integers) and calendar attributes.

None of them use time-zone-aware timestamps, so results are independent of the session time zone.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from newsgauge.model import Period


def to_date_key(day: date) -> int:
    """Convert a Python date to a date key."""
    return day.year * 10000 + day.month * 100 + day.day


def date_key(column: str) -> Column:
    """Convert a date column to a date key."""
    return F.expr(f"year({column}) * 10000 + month({column}) * 100 + day({column})")


def partition_month(key: str | int) -> Column:
    """Return the yyyyMM partition value for a date key, clamped to the years 1900-2199."""
    return F.expr(f"int(least(greatest({key} div 100, 190001), 219912))")


def date_from_key(key: str) -> Column:
    """Convert a yyyyMMdd integer column to a date, or null if the date is invalid."""
    parts = f"int({key} div 10000), int({key} div 100 % 100), int({key} % 100)"
    # ``make_date`` is much faster, but raises on an invalid date.
    is_known_valid = (
        f"{key} % 100 BETWEEN 1 AND 28 AND {key} % 10000 BETWEEN 100 AND 1299"
    )
    fallback = f"date(try_make_timestamp_ntz({parts}, 0, 0, 0))"
    return F.expr(f"if({is_known_valid}, make_date({parts}), {fallback})")


def key_in_period(column: str, period: Period) -> Column:
    """Check that a date key is a valid date in the period. The range predicate is pushed down."""
    in_range = F.expr(
        f"{column} BETWEEN {to_date_key(period.first)} AND {to_date_key(period.last)}"
    )
    return in_range & F.isnotnull(date_from_key(column))


def week_start(column: str) -> Column:
    """Return the Monday on or before a date."""
    return F.date_sub(column, F.weekday(column))


def minutes_between(start: str, end: str) -> Column:
    """Return the minutes between two ``timestamp_ntz`` values, rounded down."""
    # ``timestampdiff`` uses the session time zone, so it is off by an hour across DST transitions.
    micros = f"(({end} - {start}) div INTERVAL 1 MICROSECOND)"
    return F.expr(f"({micros} - pmod({micros}, 60000000)) div 60000000")


def date_names(column: str) -> dict[str, Column]:
    """Return full English weekday and month names, keyed by calendar column name."""
    midnight = F.col(column).cast("timestamp_ntz")
    return {
        "dayofweekname": F.date_format(midnight, "EEEE"),
        "calendarmonthname": F.date_format(midnight, "MMMM"),
    }


def date_parts(column: str) -> dict[str, Column]:
    """Return numeric date attributes, using Sunday = 0, ISO weeks and calendar (not ISO) years."""
    return {
        "dayofweek": F.dayofweek(column) - 1,
        "dayofmonth": F.dayofmonth(column),
        "dayofyear": F.dayofyear(column),
        "calendarweek": F.weekofyear(column),
        "calendarmonth": F.month(column),
        "calendaryear": F.year(column),
    }
