"""Event volume reports: counts by time, location and type, plus top events and actors."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from newsgauge.functions.dates import key_in_period, week_start
from newsgauge.functions.ordering import arg_max
from newsgauge.functions.ratings import mean_rating
from newsgauge.functions.text import ascii_upper
from newsgauge.matching.actors import with_resolved_names
from newsgauge.model import RATING, UNKNOWN, Period
from newsgauge.operators.ranking import top_per_group
from newsgauge.reports.levels import (
    PLACE_LEVELS,
    TIME_LEVELS,
    TYPE_LEVELS,
    level_columns,
)
from newsgauge.sources.star import read_facts, read_facts_in_period


def event_types_by_country(
    spark: SparkSession, star_dir: str, continent: str = "Europe"
) -> DataFrame:
    """Count a continent's mentions by country, event class and type, as sorted, numbered rows."""
    group_cols = ["cntry", "envtclsdesc", "evnttypdesc"]
    # An unpartitioned window is safe here: its input is only one row per country and type.
    global_window = Window.orderBy(*(F.asc_nulls_last(column) for column in group_cols))
    return (
        read_facts(spark, star_dir, "continent", *group_cols)
        .filter(F.col("continent") == continent)
        .groupBy(*group_cols)
        .agg(F.sum("evnt_cnt").alias("n"))
        .withColumn("ordinal", F.row_number().over(global_window))
        .orderBy("ordinal")
    )


def events_over_period(
    spark: SparkSession,
    star_dir: str,
    period: Period = Period(date(2019, 1, 1), date(2019, 2, 28)),
    time_level: str = "day",
    place_level: str = "region",
    type_level: str = "class",
) -> DataFrame:
    """Count a period's mentions and distinct events at the given time, location and type grain."""
    dim_cols = (
        *level_columns(PLACE_LEVELS, place_level),
        *level_columns(TYPE_LEVELS, type_level),
    )
    return (
        read_facts_in_period(spark, star_dir, period, *dim_cols)
        .withColumns(
            {
                "week_start": week_start("event_date"),
                "calendaryear": F.year("event_date"),
            }
        )
        .groupBy(*level_columns(TIME_LEVELS, time_level), *dim_cols)
        .agg(
            F.expr("coalesce(sum(evnt_cnt), 0) AS n_mentions"),
            F.count_distinct("globaleventid").alias("n_events"),
        )
    )


def top_events_by_country(
    spark: SparkSession, star_dir: str, period: Period | None = None, k: int = 5
) -> DataFrame:
    """Return the ``k`` most mentioned events per country and month, with their coverage share."""
    group_cols = ["cntrycd", "year_month"]
    facts_df = read_facts_in_period(spark, star_dir, period, "cntrycd")
    events_df = facts_df.groupBy(*group_cols, "globaleventid").agg(
        F.count("*").alias("n_rows"), mean_rating().alias("avg_rating")
    )
    return (
        top_per_group(events_df, group_cols, [F.desc("n_rows"), "globaleventid"], k)
        .join(facts_df.groupBy(*group_cols).count(), group_cols)
        .selectExpr(
            *group_cols,
            "place",
            "globaleventid",
            "n_rows",
            "n_rows / count AS coverage_share",
            "avg_rating",
        )
    )


def top_actors_by_region(
    spark: SparkSession, star_dir: str, k: int = 10, aliases_dir: str | None = None
) -> DataFrame:
    """Return the top ``k`` named actors per region by number of negatively rated events.

    Names are trimmed and uppercased before grouping. If ``aliases_dir`` holds the output of
    ``resolve_actor_aliases``, all aliases of an actor are counted together.
    """
    region_cols = ["continent", "region"]
    negative_df = read_facts(spark, star_dir, *region_cols).filter(f"{RATING} < 0")
    negative_df = negative_df.select(*region_cols, "actorname", "globaleventid", RATING)
    if aliases_dir:
        negative_df = with_resolved_names(negative_df, spark.read.parquet(aliases_dir))
    actors_df = (
        negative_df.withColumn("actor", ascii_upper(F.trim("actorname")))
        .filter(f"actor NOT IN ('', '{UNKNOWN}')")
        .groupBy(*region_cols, "actor")
        .agg(
            F.count_distinct("globaleventid").alias("n_events"),
            F.min(RATING).alias("worst_rating"),
        )
    )
    top_actors_df = top_per_group(
        actors_df, region_cols, [F.desc("n_events"), "actor"], k
    )
    return top_actors_df.select(
        *region_cols, "place", "actor", "n_events", "worst_rating"
    )


def event_mix_shift(
    spark: SparkSession,
    star_dir: str,
    period_a: Period = Period.month(2019, 1),
    period_b: Period = Period.month(2019, 2),
) -> DataFrame:
    """Measure the change in each country's event type distribution between two periods.

    ``shift`` is the total variation distance: the share of coverage that moved to other types,
    from 0 to 1. ``rising_type`` is the type whose share grew most, and ``rise`` is that increase.
    """
    in_a = key_in_period("date_key", period_a)
    in_b = key_in_period("date_key", period_b)
    country_window = Window.partitionBy("cntrycd")
    # Scale each type's gain in share by n_a * n_b to get an integer, so equal gains tie exactly.
    scaled_gain = "cast(b AS decimal(17,0)) * n_a - cast(a AS decimal(17,0)) * n_b"
    return (
        read_facts(spark, star_dir, "cntrycd", "evntypcd", periods=[period_a, period_b])
        .filter(F.isnotnull("evntypcd"))
        .groupBy("cntrycd", "evntypcd")
        .agg(F.count_if(in_a).alias("a"), F.count_if(in_b).alias("b"))
        .withColumns(
            {
                "n_a": F.sum("a").over(country_window),
                "n_b": F.sum("b").over(country_window),
            }
        )
        .filter("n_a > 0 AND n_b > 0")
        .selectExpr("*", f"{scaled_gain} AS gain")
        .groupBy("cntrycd", "n_a", "n_b")
        .agg(
            F.expr("double(sum(abs(gain))) / (2D * n_a * n_b) AS shift"),
            arg_max("evntypcd", "gain").alias("rising_type"),
            F.expr("double(max(gain)) / (1D * n_a * n_b) AS rise"),
        )
    )
