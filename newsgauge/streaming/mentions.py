"""Streaming jobs on the mention feed: deduplication, coverage waves and breaking events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from newsgauge.functions.dates import minutes_between
from newsgauge.functions.parsing import parse_time
from newsgauge.functions.text import normalize_outlet
from newsgauge.model import CONTROL, MENTION_FIELDS, PRODUCTION, Table
from newsgauge.operators.joins import null_safe_anti_join
from newsgauge.sources.landing import MENTION_FILES
from newsgauge.sources.merge_table import (
    MergeTable,
    PartitionedTable,
    mark_upserts,
    mark_deletes,
)
from newsgauge.sources.scratch import (
    materialize,
    materialize_with_metrics,
    scratch_folder,
)
from newsgauge.streaming.runtime import Pace, checkpoint_of, run_batches, stream_feed

DISTINCT_MENTIONS = Table(PRODUCTION, "distinct_mentions", MENTION_FIELDS)
COVERAGE_WAVES = Table(
    PRODUCTION,
    "coverage_waves",
    (
        "globaleventid",
        "first_time timestamp_ntz",
        "last_time timestamp_ntz",
        "n_mentions bigint",
    ),
)
BREAKING_EVENTS = Table(
    PRODUCTION,
    "breaking_events",
    (
        "globaleventid",
        "first_ts timestamp_ntz",
        "breaking_ts timestamp_ntz",
        "minutes_to_break bigint",
        "n_outlets bigint",
    ),
)
OUTLET_MENTIONS = Table(
    CONTROL, "sightings", ("globaleventid", "outlet", "file_ts timestamp_ntz")
)

# A gap between mentions longer than this ends a session (a coverage wave).
SESSION_GAP = "60 minutes"

# An event is breaking once this many outlets have covered it.
MIN_BREAKING_OUTLETS = 10

# Event ids are sequential, so bucketing them in ranges of one million co-locates recent events
# in a few partitions. Hashing bounds the partition count regardless of the id values.
_EVENT_ID_BUCKET = "pmod(hash(try_cast(globaleventid AS bigint) div 1000000), 256)"

# Timestamps outside this range are treated as invalid and do not get their own partitions.
_FIRST_DAY = "DATE '2000-01-01'"
_LAST_DAY = "DATE '2059-12-31'"


def _partition_day_expr(ts_expr: str) -> str:
    return f"string(least(greatest(date({ts_expr}), {_FIRST_DAY}), {_LAST_DAY}))"


def stream_dedupe_mentions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Append deduplicated mentions to a table, no matter how late a duplicate arrives.

    The output table serves as the deduplication state. It is partitioned by article date, which
    all duplicates share, so each micro-batch is compared only with the partitions for its dates.
    Mentions without a valid date are partitioned by event id bucket instead.
    """
    output_dir = output_dir or scratch_folder(spark, "mentions")
    day = parse_time("tbrmved2").cast("date")
    valid_day = F.when(
        day.between(F.expr(_FIRST_DAY), F.expr(_LAST_DAY)), day.cast("string")
    )
    partition_expr = F.coalesce(valid_day, F.expr(f"'undated-' || {_EVENT_ID_BUCKET}"))
    table = PartitionedTable(spark, output_dir, DISTINCT_MENTIONS, partition_expr)

    def append_new(batch_df: DataFrame, batch_id: int) -> None:
        table.append(
            null_safe_anti_join(
                batch_df.distinct(), table.read_beside(batch_df), MENTION_FIELDS
            )
        )

    mentions = stream_feed(spark, data_dir, MENTION_FILES, pace).filter(
        "globaleventid IS NOT NULL"
    )
    checkpoint_dir = checkpoint_of(output_dir, DISTINCT_MENTIONS)
    run_batches(mentions.drop("file_ts"), checkpoint_dir, append_new, pace)
    return table.read()


def merge_sessions(spans: DataFrame) -> DataFrame:
    """Merge each event's mention spans into sessions, splitting on gaps over ``SESSION_GAP``."""
    event_window = Window.partitionBy("globaleventid").orderBy("first_time")
    prev_max_end = F.max("last_time").over(
        event_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn("reached", prev_max_end)
        .selectExpr("*", f"first_time > reached + INTERVAL {SESSION_GAP} AS after_gap")
        .withColumn("wave", F.count_if("after_gap").over(event_window))
        .groupBy("globaleventid", "wave")
        .agg(
            F.min("first_time").alias("first_time"),
            F.max("last_time").alias("last_time"),
            F.sum("n_mentions").alias("n_mentions"),
        )
        .drop("wave")
    )


def _aggregate_mention_spans(mentions: DataFrame) -> DataFrame:
    """Pre-aggregate mentions into one span per event and tumbling window of ``SESSION_GAP``.

    Mentions in one window always share a session, so high-volume events are reduced before sorting.
    """
    return (
        mentions.withColumn("time", F.coalesce(parse_time("tbrmved2"), "file_ts"))
        .groupBy("globaleventid", F.window("time", SESSION_GAP)["start"].alias("slot"))
        .agg(
            F.min("time").alias("first_time"),
            F.max("time").alias("last_time"),
            F.count("*").alias("n_mentions"),
        )
        .drop("slot")
    )


def stream_coverage_waves(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Maintain and return a table of each event's coverage sessions, including open ones.

    A late mention can extend a stored session or merge two into one. Sessions are partitioned by
    start and end date, so a micro-batch reads only the partitions that overlap its dates, no
    matter how late its mentions are.
    """
    output_dir = output_dir or scratch_folder(spark, "waves")
    merge_key = ["globaleventid", "first_time"]
    partition_expr = F.expr(
        f"{_partition_day_expr('first_time')} || '_' || {_partition_day_expr('last_time')}"
    )
    table = MergeTable(spark, output_dir, COVERAGE_WAVES, merge_key, partition_expr)
    padded_bounds = (
        f"first_time - INTERVAL {SESSION_GAP}",
        f"last_time + INTERVAL {SESSION_GAP}",
    )

    def compute_changes(batch_df: DataFrame) -> DataFrame:
        start_days, end_days = (
            F.collect_set(F.expr(_partition_day_expr(bound))) for bound in padded_bounds
        )
        new_spans, metrics = materialize_with_metrics(
            _aggregate_mention_spans(batch_df), days=F.array_union(start_days, end_days)
        )

        def overlaps_batch(partition: str) -> bool:
            first_day, last_day = partition.split("_")
            return any(first_day <= day <= last_day for day in metrics["days"])

        affected_sessions = table.read_where(overlaps_batch).join(
            new_spans, "globaleventid", "left_semi"
        )
        return mark_deletes(affected_sessions).union(
            mark_upserts(merge_sessions(affected_sessions.union(new_spans)))
        )

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.merge(f"batch-{batch_id}", lambda: compute_changes(batch_df))

    mentions = stream_feed(spark, data_dir, MENTION_FILES, pace).filter(
        "globaleventid IS NOT NULL"
    )
    mention_times = mentions.select("globaleventid", "tbrmved2", "file_ts")
    run_batches(
        mention_times, checkpoint_of(output_dir, COVERAGE_WAVES), merge_batch, pace
    )
    return table.read()


def breaking_events(
    outlet_mentions: DataFrame, min_outlets: int = MIN_BREAKING_OUTLETS
) -> DataFrame:
    """Return events that reached ``min_outlets`` outlets, with the delivery time when they did."""
    event_window = Window.partitionBy("globaleventid").orderBy("file_ts")
    candidates = (
        outlet_mentions.groupBy("globaleventid")
        .count()
        .filter(f"count >= {min_outlets}")
    )
    return (
        _get_first_outlet_mentions(
            outlet_mentions.join(candidates, "globaleventid", "left_semi")
        )
        .groupBy("globaleventid", "file_ts")
        .count()
        .withColumn("so_far", F.sum("count").over(event_window))
        .groupBy("globaleventid")
        .agg(
            F.min("file_ts").alias("first_ts"),
            F.expr(
                f"min(file_ts) FILTER (WHERE so_far >= {min_outlets}) AS breaking_ts"
            ),
            F.sum("count").alias("n_outlets"),
        )
        .filter("breaking_ts IS NOT NULL")
        .withColumn("minutes_to_break", minutes_between("first_ts", "breaking_ts"))
        .select(BREAKING_EVENTS.columns)
    )


def _get_first_outlet_mentions(outlet_mentions: DataFrame) -> DataFrame:
    return outlet_mentions.groupBy("globaleventid", "outlet").agg(
        F.min("file_ts").alias("file_ts")
    )


def stream_breaking_events(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Maintain and return a table of events that reached ten outlets, and how long that took.

    Each micro-batch records the first mention per event and outlet in a state table, then
    recomputes its events from that state. Late rows therefore correct already published timestamps.
    """
    output_dir = output_dir or scratch_folder(spark, "breaking")
    state_table = PartitionedTable(
        spark, output_dir, OUTLET_MENTIONS, F.expr(_EVENT_ID_BUCKET)
    )
    table = MergeTable(
        spark, output_dir, BREAKING_EVENTS, ["globaleventid"], F.expr(_EVENT_ID_BUCKET)
    )

    def compute_changes(batch_df: DataFrame) -> DataFrame:
        new_df = materialize(_get_first_outlet_mentions(batch_df))
        existing_df = state_table.read_beside(new_df).join(
            new_df.select("globaleventid").distinct(), "globaleventid"
        )
        # Only each outlet's earliest mention matters, so skip later mentions and replays.
        logged_df = existing_df.toDF("logged_id", "logged_outlet", "logged_ts")
        is_logged = "globaleventid = logged_id AND outlet = logged_outlet AND file_ts >= logged_ts"
        state_table.append(new_df.join(logged_df, F.expr(is_logged), "left_anti"))
        return mark_upserts(breaking_events(existing_df.unionByName(new_df)))

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.merge(f"batch-{batch_id}", lambda: compute_changes(batch_df))

    mentions = stream_feed(spark, data_dir, MENTION_FILES, pace)
    outlet_mentions = mentions.select(
        "globaleventid", normalize_outlet().alias("outlet"), "file_ts"
    ).dropna()
    run_batches(
        outlet_mentions, checkpoint_of(output_dir, BREAKING_EVENTS), merge_batch, pace
    )
    return table.read()
