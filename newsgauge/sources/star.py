"""Star schema readers for reports."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsgauge.functions.dates import (
    date_from_key,
    partition_month,
    key_in_period,
    to_date_key,
)
from newsgauge.functions.ratings import mean_from_totals, rating_sum
from newsgauge.model import (
    CALENDAR,
    DATE_DIM,
    DIMENSIONS,
    EVENT_FACT,
    MONTH,
    RATING,
    Period,
)
from newsgauge.operators.calendar import get_date_bounds
from newsgauge.operators.joins import lookup_join
from newsgauge.sources.files import Folder
from newsgauge.sources.tables import read_table, table_path


def read_calendar_period(spark: SparkSession, star_dir: str) -> Period:
    """Return the date dimension's range, or the default calendar if it is missing or empty."""
    if Folder(spark, table_path(star_dir, DATE_DIM)).exists():
        return (
            get_date_bounds(read_table(spark, star_dir, DATE_DIM), "date") or CALENDAR
        )
    return CALENDAR


def read_facts(
    spark: SparkSession,
    star_dir: str,
    *attributes: str,
    rated: bool = False,
    periods: Sequence[Period] = (),
) -> DataFrame:
    """Read facts with the given dimension attributes, ``event_date`` and ``year_month``.

    The grain is one row per event mention, so a mean over facts weights events by their coverage.
    Only dimensions with a requested attribute are joined, and facts with no match in one of them
    are dropped. ``rated`` filters out null ratings. ``periods`` keeps only facts with a valid date
    in one of the periods, and prunes a warehouse's other month partitions.
    """
    facts = read_table(spark, star_dir, EVENT_FACT.plus(f"{MONTH} int"))
    if periods:
        month_ranges = (
            [partition_month(to_date_key(day)) for day in (p.first, p.last)]
            for p in periods
        )
        month_filter = reduce(
            or_, (F.col(MONTH).between(*bounds) for bounds in month_ranges)
        )
        date_filter = reduce(
            or_, (key_in_period("date_key", period) for period in periods)
        )
        # External snapshots are not partitioned by month, so their month column is null.
        facts = facts.filter(F.coalesce(month_filter, F.lit(True))).filter(date_filter)
    if rated:
        facts = facts.filter(f"{RATING} IS NOT NULL")
    for dimension in DIMENSIONS:
        dim_columns = [name for name in attributes if name in dimension.columns]
        if dim_columns:
            dim_df = read_table(spark, star_dir, dimension.stored)
            facts = lookup_join(
                facts, dim_df.selectExpr(dimension.key, *dim_columns), dimension.key
            )
    return facts.withColumns(
        {
            "event_date": date_from_key("date_key"),
            MONTH: F.expr("int(date_key div 100)"),
        }
    )


def read_facts_in_period(
    spark: SparkSession,
    star_dir: str,
    period: Period | None,
    *attributes: str,
    rated: bool = False,
) -> DataFrame:
    """Read facts with a valid date in ``period``, which defaults to the full calendar range."""
    periods = [period or read_calendar_period(spark, star_dir)]
    return read_facts(spark, star_dir, *attributes, rated=rated, periods=periods)


def read_country_days(
    spark: SparkSession, star_dir: str, period: Period | None
) -> DataFrame:
    """Aggregate rated facts by country and day into ``n_rows``, ``total`` and ``avg_rating``.

    ``day_number`` is the number of days since the Unix epoch. Each country has at most one row per
    day regardless of its fact count, so windows partitioned by country are safe from skew.
    """
    return (
        read_facts_in_period(spark, star_dir, period, "cntrycd", rated=True)
        .groupBy("cntrycd", "event_date")
        .agg(F.count("*").alias("n_rows"), rating_sum().alias("total"))
        .withColumns(
            {
                "avg_rating": mean_from_totals("total", "n_rows"),
                "day_number": F.unix_date("event_date"),
            }
        )
    )
