"""Raw feed audits: availability, column profiling and deduplication."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsgauge.functions.ordering import arg_max, min_struct
from newsgauge.model import (
    EVENT_FEED,
    EVENT_FIELDS,
    MENTION_FEED,
    MENTION_FIELDS,
    Table,
)
from newsgauge.operators.calendar import generate_spanning_dates
from newsgauge.operators.joins import skew_join
from newsgauge.sources.scratch import materialize
from newsgauge.sources.tables import read_table

# The feeds deliver one file every 15 minutes.
SLOT_MINUTES = 15
SLOTS_PER_DAY = 24 * 60 // SLOT_MINUTES

# Default size of a SQL warehouse text column declared without a length.
TEXT_COLUMN_BYTES = 256


def feed_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report feed availability and the longest run of missing slots for each batch date.

    A date is ``ready`` if both feeds have rows, and ``complete`` if both cover every 15-minute
    slot. Dates between the first and last delivery are included even if they have no rows.
    """

    def count_rows_per_file(feed: Table, counts_sql: str) -> DataFrame:
        return (
            read_table(spark, data_dir, feed)
            .groupBy("file_ts")
            .count()
            .selectExpr(
                "date(file_ts) AS batch_date",
                f"int((hour(file_ts) * 60 + minute(file_ts)) div {SLOT_MINUTES}) AS slot",
                f"inline(array({counts_sql})) AS (events, mentions)",
            )
        )

    daily_stats_df = materialize(
        count_rows_per_file(EVENT_FEED, "(count, 0L)")
        .union(count_rows_per_file(MENTION_FEED, "(0L, count)"))
        .groupBy("batch_date")
        .agg(
            F.expr("sum(events) AS n_events"),
            F.expr("sum(mentions) AS n_mentions"),
            F.expr("collect_set(slot) FILTER (WHERE events > 0) AS with_events"),
            F.expr("collect_set(slot) FILTER (WHERE mentions > 0) AS with_mentions"),
        )
    )
    # Measure gaps between successive slots present in both feeds, with a sentinel at each end of the day.
    common_slots_sql = "coalesce(array_intersect(with_events, with_mentions), array())"
    gap_boundaries = F.expr(
        f"array_sort(concat({common_slots_sql}, array(-1, {SLOTS_PER_DAY})))"
    )
    return (
        generate_spanning_dates(daily_stats_df, "batch_date")
        .join(daily_stats_df, "batch_date", "left")
        .withColumn("fences", gap_boundaries)
        .selectExpr(
            "batch_date",
            "coalesce(n_events, 0) AS n_events",
            "coalesce(n_mentions, 0) AS n_mentions",
            "coalesce(array_size(with_events), 0) AS event_slots",
            "coalesce(array_size(with_mentions), 0) AS mention_slots",
            "array_max(transform(fences, (at, i) -> get(fences, i + 1) - at - 1)) AS longest_gap",
        )
        .selectExpr(
            "*",
            "n_events > 0 AND n_mentions > 0 AS ready",
            "longest_gap = 0 AS complete",
        )
    )


def profile_columns(
    df: DataFrame, columns: tuple[str, ...], max_bytes: int
) -> DataFrame:
    """Profile string columns in one scan: null count, exact distinct count, byte lengths and mode."""
    value_counts_df = (
        df.unpivot([], list(columns), "column_name", "value")
        .groupBy("column_name", "value")
        .agg(F.count("*").alias("n"))
    )
    # Add a zero-count row per column so that every column is reported even if the table is empty.
    column_names_sql = ", ".join(f"'{column}'" for column in columns)
    placeholder_df = df.sparkSession.range(1, numPartitions=1).selectExpr(
        f"explode(array({column_names_sql})) AS column_name",
        "string(NULL) AS value",
        "0L AS n",
    )
    non_null_count_sql = "if(value IS NULL, 0, n)"
    return (
        value_counts_df.union(placeholder_df)
        .groupBy("column_name")
        .agg(
            F.expr("sum(n) AS n_rows"),
            F.expr("sum(if(value IS NULL, n, 0)) AS n_null"),
            F.expr("count(value) AS n_distinct"),
            F.expr("max(octet_length(value)) AS max_bytes"),
            F.expr(f"sum(if(octet_length(value) > {max_bytes}, n, 0)) AS n_overlong"),
            arg_max("value", non_null_count_sql).alias("top_value"),
            F.expr(f"max({non_null_count_sql}) AS top_count"),
        )
    )


def feed_column_profile(
    spark: SparkSession, data_dir: str, max_bytes: int = TEXT_COLUMN_BYTES
) -> DataFrame:
    """Profile every string column of both feeds, counting values longer than ``max_bytes``."""

    def profile_feed(feed: Table, columns: tuple[str, ...]) -> DataFrame:
        profile_df = profile_columns(
            read_table(spark, data_dir, feed), columns, max_bytes
        )
        return profile_df.selectExpr(f"'{feed.name}' AS table_name", "*")

    return profile_feed(EVENT_FEED, EVENT_FIELDS).union(
        profile_feed(MENTION_FEED, MENTION_FIELDS)
    )


def dedupe_event_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate events by ID, adding counts of deliveries and distinct versions.

    Records are expected to be immutable, so keep the earliest row, breaking ties within a file by
    the smallest column values. Most events have no duplicates and skip the full-row comparison.
    """
    non_key_columns = [field for field in EVENT_FIELDS if field != "globaleventid"]
    events = read_table(spark, data_dir, EVENT_FEED).filter("globaleventid IS NOT NULL")
    duplicate_counts_df = materialize(
        events.groupBy("globaleventid").count().filter("count > 1")
    )
    joined_df = skew_join(events, duplicate_counts_df, ["globaleventid"], "left")
    unique_events_df = joined_df.filter("count IS NULL").selectExpr(
        *EVENT_FEED.columns, "1L", "1L"
    )
    return (
        joined_df.filter("count > 1")
        .groupBy(*EVENT_FIELDS, "count")
        .agg(F.min("file_ts").alias("file_ts"))
        .groupBy("globaleventid", "count")
        .agg(
            min_struct(["file_ts", *non_key_columns]).alias("kept"),
            F.count("*").alias("n_versions"),
        )
        .selectExpr(
            "globaleventid",
            *(f"kept.{column}" for column in (*non_key_columns, "file_ts")),
            "count AS n_deliveries",
            "n_versions",
        )
        .union(unique_events_df)
    )
