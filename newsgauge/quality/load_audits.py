"""Load audits: rows that are rejected, dropped, fanned out by joins or loaded twice.

These audits multiply pre-aggregated counts instead of joining events to individual mentions. This
avoids skew, as a heavily mentioned event is reduced to one row per day before any join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsgauge.functions.parsing import parse_day
from newsgauge.functions.ratings import mean_from_totals, mean_rating
from newsgauge.model import (
    CALENDAR,
    CODES,
    CONTROL,
    DIMENSIONS,
    EVENT_FACT,
    EVENT_FEED,
    RATING,
    UNKNOWN,
    Period,
    Table,
)
from newsgauge.operators.joins import lookup_join, skew_join
from newsgauge.operators.staging import (
    validate_lines,
    filter_rejected,
    rejection_reason,
    parse_failure_conditions,
)
from newsgauge.operators.wide import (
    PAIR_JOIN_KEYS,
    filter_located_events,
    count_mentions,
    with_fallbacks,
)
from newsgauge.sources.scratch import scratch_folder
from newsgauge.sources.staging_files import read_landed_staging_lines, read_staged_rows
from newsgauge.sources.star import read_calendar_period
from newsgauge.sources.tables import (
    ByDimension,
    read_code_tables,
    read_feed,
    read_feeds,
    read_members,
    read_table,
    table_path,
)

REJECTED_EVENTS = Table(CONTROL, "rejected_events", EVENT_FEED.fields)


def with_code_match_counts(events: DataFrame, code_tables: ByDimension) -> DataFrame:
    """Fill null codes with ``UNKNOWN`` and add ``listed_<code>``, the match count in each code table."""
    events = events.fillna(UNKNOWN, list(CODES))
    for dimension, code_table in code_tables.items():
        code_counts_df = code_table.groupBy(dimension.code).agg(
            F.expr(f"count(*) AS listed_{dimension.code}")
        )
        events = lookup_join(events, code_counts_df, dimension.code, "left")
    return events.fillna(0, [f"listed_{code}" for code in CODES])


def load_reconciliation(
    spark: SparkSession, data_dir: str, calendar: Period = CALENDAR
) -> DataFrame:
    """Return row counts per batch date after each load step, from the raw feeds to the fact table."""
    events, mentions = read_feeds(spark, data_dir)
    flagged_df = with_fallbacks(events).withColumn(
        "located", F.expr("bigint(cntrycd IS NOT NULL)")
    )
    fanout_df = with_code_match_counts(
        flagged_df, read_code_tables(spark, data_dir)
    ).withColumns(
        {
            "wide": F.expr(
                " * ".join(["located", *(f"listed_{code}" for code in CODES)])
            ),
            "is_valid": rejection_reason().isNull(),
            "in_calendar": parse_day().between(calendar.first, calendar.last),
        }
    )
    # Number of rows that one mention of the event row produces at each step.
    rows_per_mention = {
        "pairs": "located",
        "unmatched": "if(wide = 0, located, 0)",
        "wide": "wide",
        "valid": "if(is_valid, wide, 0)",
        "facts": "if(is_valid AND in_calendar, wide, 0)",
    }
    event_counts_df = fanout_df.selectExpr(
        *PAIR_JOIN_KEYS,
        "1L AS events",
        *(f"{expr} AS {step}" for step, expr in rows_per_mention.items()),
    )
    counts_by_key_df = (
        event_counts_df.unionByName(
            mentions.selectExpr(*PAIR_JOIN_KEYS, "1L AS mentions"), True
        )
        .groupBy(*PAIR_JOIN_KEYS)
        .agg(
            *(
                F.expr(f"nvl(sum({c}), 0) AS {c}")
                for c in ("events", "mentions", *rows_per_mention)
            )
        )
    )
    joinable_mentions_sql = "if(globaleventid IS NULL, 0, mentions)"
    return counts_by_key_df.groupBy("batch_date").agg(
        F.expr("sum(events) AS n_events"),
        F.expr("sum(mentions) AS n_mentions"),
        F.expr("sum(pairs) AS n_located"),
        *(
            F.expr(f"sum({step} * {joinable_mentions_sql}) AS n_{step}")
            for step in rows_per_mention
        ),
    )


def code_table_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find codes in use that are missing or duplicated in a code table, with affected row counts.

    The load silently drops event-mention pairs when ``n_listed`` is 0, and duplicates them when it
    is greater than 1.
    """
    events, mentions = read_feeds(spark, data_dir)
    stack_args = ", ".join(
        f"'{d.code_table.name}', {d.code}, listed_{d.code}" for d in DIMENSIONS
    )
    group_columns = ["code_table", "code", "n_listed"]
    affected_df = (
        with_code_match_counts(
            filter_located_events(events), read_code_tables(spark, data_dir)
        )
        .selectExpr(
            *PAIR_JOIN_KEYS,
            f"stack({len(DIMENSIONS)}, {stack_args}) AS ({', '.join(group_columns)})",
        )
        .filter("n_listed != 1")
        .groupBy(*group_columns, *PAIR_JOIN_KEYS)
        .agg(F.count("*").alias("n_events"))
    )
    return (
        affected_df.join(count_mentions(mentions), list(PAIR_JOIN_KEYS), "left")
        .groupBy(*group_columns)
        .agg(
            F.expr("sum(n_events) AS n_events"),
            F.expr("coalesce(sum(n_events * n_mentions), 0) AS n_pairs"),
        )
    )


def rejected_events(
    spark: SparkSession, data_dir: str, quarantine_dir: str | None = None
) -> DataFrame:
    """Return each raw event value that the load would fail to parse, with the event's mention count.

    The full rejected rows are written to the ``rejected_events`` table in ``quarantine_dir`` (a
    scratch directory by default), so that they can be fixed and redelivered.
    """
    events, mentions = read_feeds(spark, data_dir)
    failure_conditions = parse_failure_conditions()
    quarantine_dir = quarantine_dir or scratch_folder(spark, "quarantine")
    rejected_df = events.filter(F.greatest(*failure_conditions.values())).drop(
        "batch_date"
    )
    rejected_df.write.mode("overwrite").parquet(
        table_path(quarantine_dir, REJECTED_EVENTS)
    )
    quarantined_df = read_feed(spark, quarantine_dir, REJECTED_EVENTS)

    parse_errors = F.array(
        *(
            F.when(
                condition,
                F.expr(f"struct('{column}' AS column_name, {column} AS raw_value)"),
            )
            for column, condition in failure_conditions.items()
        )
    )
    raw_values_df = quarantined_df.select("batch_date", "file_ts", *failure_conditions)
    return (
        skew_join(raw_values_df, count_mentions(mentions), PAIR_JOIN_KEYS, "left")
        .select(
            "globaleventid",
            "file_ts",
            "n_mentions",
            F.inline(F.array_compact(parse_errors)),
        )
        .selectExpr(
            "globaleventid",
            "file_ts",
            "column_name",
            "raw_value",
            "if(raw_value IS NULL, 'missing', 'malformed') AS reason",
            "coalesce(n_mentions, 0) AS n_mentions",
        )
    )


def quarantine_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lines that would be quarantined, by landed staging file and rejection reason."""
    rejected_df = filter_rejected(
        validate_lines(read_landed_staging_lines(spark, data_dir))
    )
    return rejected_df.groupBy("path", "reason").agg(F.count("*").alias("n_lines"))


def key_resolution_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find staged codes and dates that don't resolve to exactly one dimension key, with row counts.

    The fact load silently drops rows whose date is outside the calendar or whose code has no
    dimension member yet. Rows with multiple matches are written once for each of their ``n_keys``.
    """
    calendar = read_calendar_period(spark, data_dir)
    in_calendar = parse_day().between(calendar.first, calendar.last).cast("bigint")
    staged_df = with_code_match_counts(
        read_staged_rows(spark, data_dir), read_members(spark, data_dir)
    )
    natural_keys = (*CODES, "day")
    stack_args = ", ".join(
        f"'{column}', {column}, listed_{column}" for column in natural_keys
    )
    return (
        staged_df.withColumn("listed_day", in_calendar)
        .selectExpr(
            f"stack({len(natural_keys)}, {stack_args}) AS (column_name, value, n_keys)"
        )
        .filter("n_keys != 1")
        .groupBy("column_name", "value", "n_keys")
        .agg(F.count("*").alias("n_rows"))
    )


def repeated_fact_audit(spark: SparkSession, star_dir: str) -> DataFrame:
    """Report duplicate fact rows per date and their effect on the mean rating.

    Some duplicates are expected. A date is flagged as ``suspect`` (possibly loaded twice) when at
    least half of its distinct rows are duplicated.
    """
    row_counts_df = (
        read_table(spark, star_dir, EVENT_FACT).groupBy(*EVENT_FACT.columns).count()
    )
    rated_count_sql = f"sum(count) FILTER (WHERE {RATING} IS NOT NULL)"
    return (
        row_counts_df.groupBy("date_key")
        .agg(
            F.expr("sum(count) AS n_rows"),
            F.expr("count(*) AS n_distinct"),
            F.expr("count_if(count > 1) AS n_repeated"),
            mean_from_totals(f"sum({RATING} * count)", rated_count_sql).alias(
                "avg_rating"
            ),
            mean_rating().alias("avg_rating_distinct"),
        )
        .selectExpr("*", "2 * n_repeated >= n_distinct AS suspect")
    )
