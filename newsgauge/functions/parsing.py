"""Strict parsers for the feeds' string fields. Each returns null for invalid input.

Plain casts also accept padding, signs and exponents, so the format is validated first.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from newsgauge.model import RATING_TYPE

# Validation regex for each field type.
EVENT_ID_PATTERN = "[0-9]{1,18}"
COUNT_PATTERN = "[0-9]{1,9}"
RATING_PATTERN = "-?[0-9]{1,2}([.][0-9])?"
DATE_PATTERN = "(?!0000)[0-9]{8}"
TIMESTAMP_PATTERN = DATE_PATTERN + "([01][0-9]|2[0-3])[0-5][0-9][0-5][0-9]"


def full_match_sql(column: str, pattern: str) -> str:
    """Build SQL for a full regex match. ``$`` would also match before a trailing newline."""
    return rf"{column} RLIKE r'\A{pattern}\z'"


def _when_matches(column: str, pattern: str, value_sql: str) -> Column:
    return F.expr(f"CASE WHEN {full_match_sql(column, pattern)} THEN {value_sql} END")


def parse_event_id(column: str = "globaleventid") -> Column:
    """Parse an event id as a bigint."""
    return _when_matches(column, EVENT_ID_PATTERN, f"try_cast({column} AS bigint)")


def parse_count(column: str = "nummentions") -> Column:
    """Parse a count as an int."""
    return _when_matches(column, COUNT_PATTERN, f"try_cast({column} AS int)")


def parse_rating(column: str = "goldsteinscale") -> Column:
    """Parse a stability rating as an exact decimal."""
    return _when_matches(column, RATING_PATTERN, f"try_cast({column} AS {RATING_TYPE})")


def _int_substrings_sql(column: str, *spans: tuple[int, int]) -> str:
    return ", ".join(
        f"try_cast(substr({column}, {pos}, {width}) AS int)" for pos, width in spans
    )


def parse_day(column: str = "day") -> Column:
    """Parse a yyyyMMdd string as a date."""
    parts = _int_substrings_sql(column, (1, 4), (5, 2), (7, 2))
    return _when_matches(
        column, DATE_PATTERN, f"date(try_make_timestamp_ntz({parts}, 0, 0, 0))"
    )


def parse_time(column: str) -> Column:
    """Parse a yyyyMMddHHmmss string as a ``timestamp_ntz``."""
    parts = _int_substrings_sql(
        column, (1, 4), (5, 2), (7, 2), (9, 2), (11, 2), (13, 2)
    )
    return _when_matches(column, TIMESTAMP_PATTERN, f"try_make_timestamp_ntz({parts})")
