"""The calendar dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsgauge.functions.dates import date_key, date_names, date_parts
from newsgauge.model import DATE_DIM, Period
from newsgauge.operators.joins import lookup_join

DAYS_PER_TASK = 100_000


def generate_date_range(
    spark: SparkSession, period: Period, output_col: str = "date"
) -> DataFrame:
    """Generate one row per day of the period."""
    offsets = spark.range(
        period.n_days, numPartitions=1 + period.n_days // DAYS_PER_TASK
    )
    return offsets.selectExpr(
        f"date_add(DATE '{period.first}', int(id)) AS {output_col}"
    )


def get_date_bounds(df: DataFrame, date_col: str) -> Period | None:
    """Return the period from the earliest to the latest date, or None if there are no dates."""
    min_date, max_date = df.selectExpr(f"min({date_col})", f"max({date_col})").first()
    return Period(min_date, max_date) if min_date else None


def generate_spanning_dates(df: DataFrame, date_col: str) -> DataFrame:
    """Generate one row per day from the earliest to the latest value of a date column."""
    bounds = df.selectExpr(f"min({date_col}) AS first", f"max({date_col}) AS last")
    return bounds.selectExpr(f"explode(sequence(first, last)) AS {date_col}")


def build_calendar(spark: SparkSession, period: Period) -> DataFrame:
    """Build the calendar dimension for a period. ``lastdayinmonth`` is reserved and stays null."""
    attributes = {
        "datekey": date_key("date"),
        **date_names("date"),
        **date_parts("date"),
        "lastdayinmonth": F.expr("string(NULL)"),
    }
    return (
        generate_date_range(spark, period)
        .withColumns(attributes)
        .selectExpr(*DATE_DIM.columns)
    )


def resolve_date_key(df: DataFrame, calendar: DataFrame) -> DataFrame:
    """Replace ``event_date`` with ``date_key``, dropping rows whose date is not in the calendar."""
    key_lookup = calendar.selectExpr("date AS event_date", "datekey AS date_key")
    return lookup_join(df, key_lookup, "event_date").drop("event_date")
