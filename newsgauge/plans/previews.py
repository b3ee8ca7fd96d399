"""Preview the output of each load step from a table directory, without writing to the warehouse.

When a load drops or duplicates rows, run these previews in order to find the step responsible.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsgauge.model import (
    DIMENSIONS,
    EVENT_FACT,
    EVENT_FEED,
    MENTION_FEED,
    STAGED_FACT,
    Dimension,
)
from newsgauge.operators import wide
from newsgauge.operators.calendar import build_calendar, resolve_date_key
from newsgauge.operators.columns import rename_in_order, union_all
from newsgauge.operators.dimensions import (
    codes_to_keys,
    to_member_listing,
    next_surrogate_key,
    deduplicate_by_code,
    filter_new_codes,
    distinct_variants,
    assign_surrogate_keys,
)
from newsgauge.operators.staging import TYPED_COLUMNS, with_typed_columns
from newsgauge.sources.scratch import materialize
from newsgauge.sources.staging_files import read_staged_rows
from newsgauge.sources.star import read_calendar_period
from newsgauge.sources.tables import (
    ByDimension,
    conform,
    read_code_tables,
    read_feeds,
    read_members,
    read_table,
)

# Descriptive names for the mention feed's placeholder columns. Renames are applied in order.
MENTION_RENAMES = {
    "tbrmved1": "event_time",
    "tbrmved2": "mention_time",
    "tbrmved3": "mention_type",
    "newsource": "source",
    "evntname": "article",
    "source": "outlet",
    "tone": "mention_tone",
}


def rename_feed_columns(
    spark: SparkSession,
    data_dir: str,
    old: Sequence[str] = tuple(MENTION_RENAMES),
    new: Sequence[str] = tuple(MENTION_RENAMES.values()),
) -> DataFrame:
    """Return the mention feed with columns renamed from ``old`` to ``new``, in order."""
    return rename_in_order(read_table(spark, data_dir, MENTION_FEED), old, new)


def events_by_role(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the event feed with actor 1 columns named like actor 2 columns, for comparison."""
    actor1_columns = [
        column.replace("actor2", "actor1") for column in wide.FALLBACKS.values()
    ]
    return rename_in_order(
        read_table(spark, data_dir, EVENT_FEED), list(wide.FALLBACKS), actor1_columns
    )


def events_with_fallbacks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all events with missing actor 1 values filled from actor 2."""
    return wide.with_fallbacks(read_table(spark, data_dir, EVENT_FEED))


def located_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the events that have a country."""
    return wide.filter_located_events(read_table(spark, data_dir, EVENT_FEED))


def event_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each event's day, month of year and year as they appear in the wide table."""
    events = wide.with_month_of_year(read_table(spark, data_dir, EVENT_FEED))
    return events.select("globaleventid", "day", "month", "year")


def typed_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each event's typed ID, date, rating and count, with null for unparseable values."""
    typed = with_typed_columns(read_table(spark, data_dir, EVENT_FEED))
    return typed.select([name for _, name in TYPED_COLUMNS.values()])


def mention_essentials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mention feed with only the columns the load uses."""
    used = ("globaleventid", *wide.MENTION_DETAILS, "file_ts")
    unused = [column for column in MENTION_FEED.columns if column not in used]
    return read_table(spark, data_dir, MENTION_FEED).drop(*unused)


def raw_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return located events joined to their same-day mentions, before nulls are filled."""
    events, mentions = read_feeds(spark, data_dir)
    return wide.join_events_to_mentions(
        wide.filter_located_events(events).selectExpr(
            *wide.PAIR_JOIN_KEYS, *wide.EVENT_DETAILS
        ),
        mentions.selectExpr(*wide.PAIR_JOIN_KEYS, *wide.MENTION_DETAILS),
    )


def filled_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return event-mention pairs before the code table joins, with nulls filled as unknown."""
    return wide.build_clean_pairs(*read_feeds(spark, data_dir))


def labelled_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the wide rows: pairs that match all four code tables, with their labels."""
    return wide.wide_rows(
        *read_feeds(spark, data_dir), read_code_tables(spark, data_dir)
    )


def staged_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid staging lines as typed facts, before surrogate key lookup."""
    return conform(with_typed_columns(read_staged_rows(spark, data_dir)), STAGED_FACT)


def _staged_variants(spark: SparkSession, data_dir: str) -> ByDimension:
    dimension_columns = [
        column for dimension in DIMENSIONS for column in dimension.columns
    ]
    df = materialize(read_staged_rows(spark, data_dir).selectExpr(*dimension_columns))
    return {dimension: distinct_variants(df, dimension) for dimension in DIMENSIONS}


def _new_code_variants(spark: SparkSession, data_dir: str) -> ByDimension:
    stored = read_members(spark, data_dir)
    return {
        d: filter_new_codes(df, stored[d], d)
        for d, df in _staged_variants(spark, data_dir).items()
    }


def staged_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct code and label combinations in the staged rows, per dimension."""
    variants = _staged_variants(spark, data_dir)
    return union_all(
        to_member_listing(df, dimension) for dimension, df in variants.items()
    )


def unseen_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged variants whose code has no stored member yet."""
    variants = _new_code_variants(spark, data_dir)
    return union_all(
        to_member_listing(df, dimension) for dimension, df in variants.items()
    )


def planned_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the members the next load will insert, with their surrogate keys."""
    stored = read_members(spark, data_dir)

    def build_new_members(dimension: Dimension, candidates: DataFrame) -> DataFrame:
        start_key = next_surrogate_key(stored[dimension], dimension)
        members = assign_surrogate_keys(
            deduplicate_by_code(candidates, dimension), dimension, start_key
        )
        return to_member_listing(
            members, dimension, F.col(dimension.key).alias("member_key")
        )

    return union_all(
        build_new_members(d, df)
        for d, df in _new_code_variants(spark, data_dir).items()
    )


def facts_with_member_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged facts with codes replaced by the stored members' surrogate keys."""
    keyed = codes_to_keys(staged_fact(spark, data_dir), read_members(spark, data_dir))
    code_to_key = {dimension.code: dimension.key for dimension in DIMENSIONS}
    return keyed.select(
        [code_to_key.get(column, column) for column in STAGED_FACT.columns]
    )


def _with_date_key(facts: DataFrame, data_dir: str) -> DataFrame:
    spark = facts.sparkSession
    return resolve_date_key(
        facts, build_calendar(spark, read_calendar_period(spark, data_dir))
    )


def facts_with_date_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged facts within the calendar range, with ``date_key`` as the last column."""
    return _with_date_key(staged_fact(spark, data_dir), data_dir)


def keyed_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged facts with all five keys, conformed to the production fact schema."""
    return conform(
        _with_date_key(facts_with_member_keys(spark, data_dir), data_dir), EVENT_FACT
    )
