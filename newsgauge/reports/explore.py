"""General-purpose queries for ad hoc analysis not covered by the standard reports."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from types import MappingProxyType

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsgauge.functions.dates import date_from_key, date_key, date_names, date_parts
from newsgauge.functions.parsing import parse_day
from newsgauge.functions.ratings import mean_rating, rounded_mean_rating
from newsgauge.model import (
    DATE_DIM,
    DIMENSIONS,
    EVENT_FACT,
    EVENT_FEED,
    KEYS,
    LANDED_LINES,
    MENTION_FEED,
    RATING,
    Table,
)
from newsgauge.operators.calendar import build_calendar, get_date_bounds
from newsgauge.operators.columns import union_all
from newsgauge.operators.joins import lookup_join
from newsgauge.sources.star import read_calendar_period, read_facts
from newsgauge.sources.tables import create_empty_df, read_feed, read_table

# Filter for material conflict root events (an article's lead event) with no actor country.
UNATTRIBUTED_CONFLICT = MappingProxyType(
    {"quadclass": "4", "isrootevent": "1", "cntrycd": None}
)


def table_sizes(
    spark: SparkSession,
    data_dir: str,
    tables: Sequence[Table] = (EVENT_FEED, MENTION_FEED, LANDED_LINES, EVENT_FACT),
) -> DataFrame:
    """Return the row count of each table. Defaults to the tables that grow over time."""
    return union_all(
        read_table(spark, data_dir, table).selectExpr(
            f"'{table.name}' AS table_name", "count(*) AS n_rows"
        )
        for table in tables
    )


def find_events(
    spark: SparkSession,
    data_dir: str,
    values: Mapping[str, str | None] = UNATTRIBUTED_CONFLICT,
) -> DataFrame:
    """Return the raw events matching all given column values. ``None`` matches null."""
    events = read_table(spark, data_dir, EVENT_FEED)
    for column, value in values.items():
        events = events.filter(
            F.isnull(column) if value is None else F.col(column) == value
        )
    return events


def flat_facts(spark: SparkSession, star_dir: str) -> DataFrame:
    """Denormalize the fact table with all five dimensions, for tools that need a single table."""
    dimension_columns = [
        column for dimension in DIMENSIONS for column in dimension.columns
    ]
    date_columns = ["dayofweekname", "calendarweek", "calendarmonth", "calendaryear"]
    calendar = build_calendar(spark, read_calendar_period(spark, star_dir))
    date_lookup = calendar.selectExpr("datekey AS date_key", *date_columns)
    fact_columns = [column for column in EVENT_FACT.columns if column not in KEYS]
    facts = lookup_join(
        read_facts(spark, star_dir, *dimension_columns), date_lookup, "date_key"
    )
    return facts.selectExpr(*fact_columns, *dimension_columns, *date_columns)


def ratings_by(
    spark: SparkSession,
    star_dir: str,
    labels: Sequence[str] = ("acttypdesc", "actdesc"),
) -> DataFrame:
    """Return the mean rating and rated row count, grouped by the given dimension columns."""
    return (
        read_facts(spark, star_dir, *labels)
        .groupBy(*labels)
        .agg(mean_rating().alias("avg_rating"), F.count(RATING).alias("n_rated"))
    )


def mentions_by(
    spark: SparkSession,
    star_dir: str,
    labels: Sequence[str] = ("relcat", "envtclsdesc"),
) -> DataFrame:
    """Count mentions, grouped by the given dimension columns."""
    return (
        read_facts(spark, star_dir, *labels)
        .groupBy(*labels)
        .agg(F.sum("evnt_cnt").alias("n"))
    )


def sorted_mentions(
    spark: SparkSession,
    star_dir: str,
    labels: Sequence[str] = ("continent", "region", "cntry"),
) -> DataFrame:
    """Return ``mentions_by`` sorted by ``labels`` in ascending order, with nulls last."""
    return mentions_by(spark, star_dir, labels).orderBy(*map(F.asc_nulls_last, labels))


def daily_world_rating(spark: SparkSession, star_dir: str) -> DataFrame:
    """Return the daily mean rating across all facts, rounded to two decimal places."""
    facts = read_table(spark, star_dir, EVENT_FACT)
    return facts.groupBy("date_key").agg(rounded_mean_rating().alias("avg_rating"))


def fact_calendar(spark: SparkSession, star_dir: str) -> DataFrame:
    """Build the date dimension rows spanning all valid dates in the fact table."""
    dates = read_table(spark, star_dir, EVENT_FACT).select(
        date_from_key("date_key").alias("date")
    )
    date_bounds = get_date_bounds(dates, "date")
    return (
        build_calendar(spark, date_bounds)
        if date_bounds
        else create_empty_df(spark, DATE_DIM)
    )


def _count_events_by_day(
    spark: SparkSession, data_dir: str, *also_by: str
) -> DataFrame:
    """Count feed events by event date and any ``also_by`` columns, excluding invalid dates."""
    return (
        read_feed(spark, data_dir, EVENT_FEED)
        .groupBy(parse_day().alias("event_date"), *also_by)
        .agg(F.count("*").alias("n_events"))
        .filter("event_date IS NOT NULL")
    )


def events_by_date_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count feed events per date key, for comparison with the fact table's row counts."""
    return _count_events_by_day(spark, data_dir).select(
        date_key("event_date").alias("date_key"), "n_events"
    )


def events_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count feed events by weekday name and month name to show the news cycle."""
    name_columns = date_names("event_date")
    daily_counts = _count_events_by_day(spark, data_dir).withColumns(name_columns)
    return daily_counts.groupBy(*name_columns).agg(F.sum("n_events").alias("n_events"))


def events_by_calendar_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count feed events per day and add date parts such as day of week, month and year."""
    return _count_events_by_day(spark, data_dir).withColumns(date_parts("event_date"))


def event_delivery_lags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events by event date, delivery lag in days, and load date.

    The daily job runs the day after delivery. Late-arriving events can change the reports for
    closed months.
    """
    return _count_events_by_day(spark, data_dir, "batch_date").select(
        "event_date",
        F.datediff("batch_date", "event_date").alias("lag_days"),
        F.date_add("batch_date", 1).alias("load_date"),
        "n_events",
    )
