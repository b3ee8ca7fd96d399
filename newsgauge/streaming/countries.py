"""Streaming aggregations by country: hourly stability and conflict alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsgauge.functions.parsing import parse_rating
from newsgauge.functions.ratings import mean_rating
from newsgauge.functions.text import event_country
from newsgauge.model import PRODUCTION, RATING_TYPE, Table
from newsgauge.sources.landing import EVENT_FILES
from newsgauge.sources.merge_table import MergeTable, mark_upserts
from newsgauge.sources.scratch import scratch_folder
from newsgauge.streaming.runtime import Pace, checkpoint_of, keep_current, stream_feed

HOURLY_STABILITY = Table(
    PRODUCTION,
    "hourly_stability",
    (
        "cntrycd",
        "hour_start timestamp_ntz",
        "n_events bigint",
        "n_rated bigint",
        "avg_rating double",
        f"worst_rating {RATING_TYPE}",
    ),
)
CONFLICT_ALERTS = Table(
    PRODUCTION,
    "conflict_alerts",
    ("cntrycd", "period_start timestamp_ntz", "n_events bigint", "n_severe bigint"),
)

# An alert requires at least MIN_SEVERE_EVENTS events rated SEVERE_RATING or lower.
SEVERE_RATING = -5
MIN_SEVERE_EVENTS = 3


def _read_country_ratings(spark: SparkSession, data_dir: str, pace: Pace) -> DataFrame:
    events = stream_feed(spark, data_dir, EVENT_FILES, pace)
    return events.select(
        event_country().alias("cntrycd"), parse_rating().alias("rating"), "file_ts"
    ).filter("cntrycd IS NOT NULL")


def _create_country_merge_table(
    spark: SparkSession, folder: str, table: Table, start: str
) -> MergeTable:
    month = F.expr(f"year({start}) * 100 + month({start})")
    return MergeTable(spark, folder, table, ["cntrycd", start], month)


def stream_hourly_stability(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Upsert event counts and ratings by country and delivery hour, and return the table."""
    output_dir = output_dir or scratch_folder(spark, "hourly")
    hourly_stats = (
        _read_country_ratings(spark, data_dir, pace)
        .groupBy("cntrycd", F.window("file_ts", "1 hour")["start"].alias("hour_start"))
        .agg(
            F.count("*").alias("n_events"),
            F.count("rating").alias("n_rated"),
            mean_rating("rating").alias("avg_rating"),
            F.min("rating").alias("worst_rating"),
        )
    )
    table = _create_country_merge_table(
        spark, output_dir, HOURLY_STABILITY, "hour_start"
    )
    keep_current(
        mark_upserts(hourly_stats),
        table,
        checkpoint_of(output_dir, HOURLY_STABILITY),
        pace,
    )
    return table.read()


def stream_conflict_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Maintain a table of 24-hour windows in which at least half a country's events are severe.

    Only rated events count, and the window slides every six hours. An alert is retracted if
    non-severe events arrive later and bring the window's severe share below half.
    """
    output_dir = output_dir or scratch_folder(spark, "alerts")
    window_start = F.window("file_ts", "24 hours", "6 hours")["start"].alias(
        "period_start"
    )
    alert_changes = (
        _read_country_ratings(spark, data_dir, pace)
        .filter("rating IS NOT NULL")
        .groupBy("cntrycd", window_start)
        .agg(
            F.count("*").alias("n_events"),
            F.expr(f"count_if(rating <= {SEVERE_RATING}) AS n_severe"),
        )
        .filter(f"n_severe >= {MIN_SEVERE_EVENTS}")
        .selectExpr("*", "2 * n_severe >= n_events AS keep")
    )
    table = _create_country_merge_table(
        spark, output_dir, CONFLICT_ALERTS, "period_start"
    )
    keep_current(alert_changes, table, checkpoint_of(output_dir, CONFLICT_ALERTS), pace)
    return table.read()
