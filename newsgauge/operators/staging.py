"""Validate wide rows and parse their typed columns for the staging star schema."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsgauge.functions.parsing import (
    parse_count,
    parse_day,
    parse_event_id,
    parse_rating,
)
from newsgauge.model import CODES, RATING, WIDE_ROWS
from newsgauge.sources.delimited import split_lines

# Maps each string column that must parse successfully to its parser and output column name.
TYPED_COLUMNS = {
    "globaleventid": (parse_event_id, "globaleventid"),
    "day": (parse_day, "event_date"),
    "goldsteinscale": (parse_rating, RATING),
    "nummentions": (parse_count, "num_mentions"),
}


def parse_failure_conditions() -> dict[str, Column]:
    """Return a condition per typed column that is true if its raw value is missing or malformed."""
    return {
        column: F.isnull(parse(column)) for column, (parse, _) in TYPED_COLUMNS.items()
    }


def rejection_reason() -> Column:
    """Return a wide row's first validation failure, or null if the row is valid."""
    missing = [F.expr(f"if({code} IS NULL, 'missing {code}', NULL)") for code in CODES]
    invalid = [
        F.when(is_invalid, f"invalid {column}")
        for column, is_invalid in parse_failure_conditions().items()
    ]
    return F.coalesce(*missing, *invalid)


def validate_lines(lines: DataFrame) -> DataFrame:
    """Split staging lines into the wide columns and add a rejection ``reason`` to invalid rows."""
    reason = F.when(F.col("well_formed"), rejection_reason()).otherwise(
        "malformed line"
    )
    return (
        split_lines(lines, WIDE_ROWS.columns)
        .withColumn("reason", reason)
        .drop("well_formed")
    )


def filter_accepted(validated_df: DataFrame) -> DataFrame:
    return validated_df.filter("reason IS NULL").drop("reason")


def filter_rejected(validated_df: DataFrame) -> DataFrame:
    return validated_df.filter("reason IS NOT NULL")


def with_typed_columns(df: DataFrame) -> DataFrame:
    """Add the staged fact table's typed columns to accepted rows, with ``evnt_cnt`` set to 1."""
    typed_columns = {
        name: parse(column) for column, (parse, name) in TYPED_COLUMNS.items()
    }
    return df.withColumns({**typed_columns, "evnt_cnt": F.lit(1)})
