"""Approximate reports with known error bounds, based on fixed-size sketches and samples."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from newsgauge.functions.dates import minutes_between
from newsgauge.functions.parsing import parse_time
from newsgauge.functions.ratings import mean_rating
from newsgauge.model import EVENT_FACT, MENTION_FEED, PRODUCTION, UNKNOWN, Period, Table
from newsgauge.operators.calendar import generate_spanning_dates
from newsgauge.operators.sampling import sample_per_group
from newsgauge.sources.scratch import scratch_folder
from newsgauge.sources.star import read_facts_in_period
from newsgauge.sources.tables import read_feed, read_table, table_path

# HyperLogLog (HLL) sketches with 2^14 registers use at most 16 kB and have a 0.8% standard error.
SKETCH_BITS = 14

# The relative rank error of an approximate percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 2000

# Top-k sketches are pre-aggregated into this many groups, so no single task merges them all.
MERGE_GROUPS = 256

DAILY_REACH = Table(
    PRODUCTION,
    "daily_reach",
    ("batch_date date", "n_mentions bigint", "events binary", "articles binary"),
)
FACT_SAMPLE = Table(
    PRODUCTION, "fact_sample", (*EVENT_FACT.fields, "cntrycd", "n_rows bigint")
)


def _sketch(expr: str) -> str:
    """Return SQL for an HLL sketch of non-null values, hashed first so empty strings count too."""
    return f"hll_sketch_agg(nvl2({expr}, xxhash64({expr}), NULL), {SKETCH_BITS})"


def _estimate(sketch: str) -> Column:
    return F.expr(f"coalesce(hll_sketch_estimate({sketch}), 0)")


def approx_country_reach(
    spark: SparkSession, star_dir: str, period: Period | None = None
) -> DataFrame:
    """Estimate distinct events and articles per country and month. Only sketches are shuffled."""
    return (
        read_facts_in_period(spark, star_dir, period, "cntrycd")
        .groupBy("cntrycd", "year_month")
        .agg(
            F.count("*").alias("n_rows"),
            _estimate(_sketch("globaleventid")).alias("approx_events"),
            _estimate(_sketch(f"nullif(evntname, '{UNKNOWN}')")).alias(
                "approx_articles"
            ),
        )
    )


def daily_reach(mentions: DataFrame) -> DataFrame:
    """Aggregate mentions per batch date into a count and HLL sketches of events and articles."""
    return mentions.groupBy("batch_date").agg(
        F.count("*").alias("n_mentions"),
        F.expr(f"{_sketch('globaleventid')} AS events"),
        F.expr(f"{_sketch('evntname')} AS articles"),
    )


def trailing_reach(summaries: DataFrame, n_days: int) -> DataFrame:
    """Merge daily summaries to estimate reach over a trailing ``n_days`` window for each date."""
    window_totals = (
        summaries.withColumn(
            "batch_date",
            F.expr(f"explode(sequence(batch_date, batch_date + {n_days - 1}))"),
        )
        .groupBy("batch_date")
        .agg(
            F.sum("n_mentions").alias("n_mentions"),
            _estimate("hll_union_agg(events)").alias("approx_events"),
            _estimate("hll_union_agg(articles)").alias("approx_articles"),
        )
    )
    return (
        generate_spanning_dates(summaries, "batch_date")
        .join(window_totals, "batch_date", "left")
        .fillna(0)
    )


def approx_rolling_reach(
    spark: SparkSession, data_dir: str, n_days: int = 7, store_dir: str | None = None
) -> DataFrame:
    """Estimate distinct events and articles over a rolling window ending on each batch date.

    Daily summaries are written to ``store_dir`` (a scratch directory by default), so
    ``trailing_reach`` can compute other window sizes without rescanning the feed.
    """
    store_dir = store_dir or scratch_folder(spark, "reach")
    summaries = daily_reach(read_feed(spark, data_dir, MENTION_FEED))
    summaries.write.mode("overwrite").parquet(table_path(store_dir, DAILY_REACH))
    return trailing_reach(read_table(spark, store_dir, DAILY_REACH), n_days)


def approx_mention_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of mention delay (minutes since the event was first seen) by batch date.

    These show how long a load would have to wait to capture a given share of the mentions.
    """
    percentiles = F.percentile_approx("delay", [0.5, 0.9, 0.99], PERCENTILE_ACCURACY)
    return (
        read_feed(spark, data_dir, MENTION_FEED)
        .withColumn("first_seen", parse_time("tbrmved1"))
        .select("batch_date", minutes_between("first_seen", "file_ts").alias("delay"))
        .groupBy("batch_date")
        .agg(
            F.count("delay").alias("n_mentions"),
            F.max("delay").alias("max_delay"),
            percentiles.alias("p"),
        )
        .filter("n_mentions > 0")
        .selectExpr("* EXCEPT (p)", "p[0] AS p50", "p[1] AS p90", "p[2] AS p99")
    )


def approx_heavy_hitters(
    spark: SparkSession, data_dir: str, min_share: float = 0.001
) -> DataFrame:
    """Find event IDs and outlets with at least ``min_share`` of the mentions in a single pass.

    The sketch's error in an item's share is below ``0.2 * min_share`` regardless of row order.
    Filtering at ``0.8 * min_share`` therefore gives no false negatives, and no false positives
    with a true share below ``0.6 * min_share``.
    """
    max_items_tracked = math.ceil(14 / min_share)
    top_k = math.ceil(2 / min_share)
    return (
        read_table(spark, data_dir, MENTION_FEED)
        .unpivot([], ["globaleventid", "newsource"], "column_name", "item")
        .filter("item IS NOT NULL")
        .withColumn("merge_group", F.spark_partition_id() % MERGE_GROUPS)
        .groupBy("column_name", "merge_group")
        .agg(
            F.count("*").alias("n"),
            F.expr(f"approx_top_k_accumulate(item, {max_items_tracked}) AS sketch"),
        )
        .groupBy("column_name")
        .agg(
            F.sum("n").alias("n_total"),
            F.expr(f"approx_top_k_combine(sketch, {max_items_tracked}) AS sketch"),
        )
        .selectExpr(
            "column_name",
            f"inline(approx_top_k_estimate(sketch, {top_k})) AS (item, approx_count)",
            "n_total",
        )
        .filter(f"approx_count >= {0.8 * min_share}D * n_total")
    )


def sampled_country_stability(
    spark: SparkSession,
    star_dir: str,
    size: int = 400,
    seed: int = 0,
    period: Period | None = None,
    store_dir: str | None = None,
) -> DataFrame:
    """Estimate mean ratings from a stratified random sample with a fixed size per country.

    The sample is written to ``store_dir`` (a scratch directory by default) for further analysis.
    Each sampled row includes ``n_rows``, its country's fact row count, for use in weighting.
    """
    store_dir = store_dir or scratch_folder(spark, "sample")
    facts = read_facts_in_period(spark, star_dir, period, "cntrycd", rated=True)
    facts_with_country = facts.selectExpr(*EVENT_FACT.columns, "cntrycd")
    sampled_facts = sample_per_group(facts_with_country, "cntrycd", size, seed)
    sampled_facts.write.mode("overwrite").parquet(table_path(store_dir, FACT_SAMPLE))
    return (
        read_table(spark, store_dir, FACT_SAMPLE)
        .groupBy("cntrycd", "n_rows")
        .agg(F.count("*").alias("n_sampled"), mean_rating().alias("sample_avg"))
    )
