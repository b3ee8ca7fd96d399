"""Rollups and cubes that aggregate every level of a hierarchy for drill-down dashboards."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from newsgauge.functions.ratings import mean_from_totals, rating_sum
from newsgauge.model import RATING, Period
from newsgauge.sources.star import read_facts, read_facts_in_period

EVENT_HIERARCHY = ("envtclscd", "evntypcd", "evntsubtypcd", "evntcd")


def _subtotals(facts: DataFrame, *grain: str) -> DataFrame:
    """Pre-aggregate additive measures to ``grain`` so grouping sets expand subtotals, not fact rows."""
    return facts.groupBy(*grain).agg(
        F.expr("count(*) AS n"),
        F.expr(f"count({RATING}) AS n_rated"),
        F.expr(f"count_if({RATING} < 0) AS n_below_zero"),
        rating_sum().alias("total"),
    )


def _event_subtotals(facts: DataFrame, *grain: str) -> DataFrame:
    """Compute subtotals that support distinct event counts at any coarser grain.

    Nearly all events belong to a single group, so their counts are additive. Only events that span
    groups keep their ID, so grouping sets mostly expand one row per group instead of one per event.
    """
    in_single_group = F.expr("count(*) OVER (PARTITION BY globaleventid) = 1")
    return (
        _subtotals(facts, *grain, "globaleventid")
        .withColumn("in_one_cell", in_single_group)
        .groupBy(*grain, F.expr("if(in_one_cell, NULL, globaleventid) AS scattered_id"))
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("n", "n_rated", "n_below_zero", "total")
            ),
            F.expr("count_if(in_one_cell) AS own_events"),
        )
    )


def _n_events() -> Column:
    return F.expr("sum(own_events) + count(DISTINCT scattered_id) AS n_events")


def _avg_rating() -> Column:
    return mean_from_totals("sum(total)", "sum(n_rated)").alias("avg_rating")


def stability_rollup(
    spark: SparkSession, star_dir: str, period: Period | None = None
) -> DataFrame:
    """Roll up monthly volume and mean rating at the world, continent, region and country levels."""
    geo_columns = ["continent", "region", "cntrycd"]
    facts = read_facts_in_period(spark, star_dir, period, *geo_columns)
    grouping_sets = [
        ["year_month", *geo_columns[:depth]] for depth in range(len(geo_columns) + 1)
    ]
    level = F.expr("""CASE WHEN grouping(continent) = 1 THEN 'world'
                WHEN grouping(region) = 1 THEN 'continent'
                WHEN grouping(cntrycd) = 1 THEN 'region'
                ELSE 'country' END AS level""")
    return (
        _event_subtotals(facts, "year_month", *geo_columns)
        .groupingSets(grouping_sets, "year_month", *geo_columns)
        .agg(
            level,
            F.sum("n").alias("n_rows"),
            _n_events(),
            _avg_rating(),
        )
        .select("year_month", "level", *geo_columns, "n_rows", "n_events", "avg_rating")
    )


def event_class_drilldown(spark: SparkSession, star_dir: str) -> DataFrame:
    """Aggregate each event hierarchy node, from class (depth 1) to code (4), with its share of its parent."""
    facts = read_facts(spark, star_dir, *EVENT_HIERARCHY)
    rolled_up_count_sql = " + ".join(f"grouping({code})" for code in EVENT_HIERARCHY)
    parent_path = F.expr(f"slice(array({', '.join(EVENT_HIERARCHY)}), 1, depth - 1)")
    sibling_window = Window.partitionBy(parent_path)
    return (
        _subtotals(facts, *EVENT_HIERARCHY)
        .rollup(*EVENT_HIERARCHY)
        .agg(
            F.expr(f"{len(EVENT_HIERARCHY)} - ({rolled_up_count_sql}) AS depth"),
            F.sum("n").alias("n_rows"),
            _avg_rating(),
        )
        .filter("depth > 0")
        .withColumn(
            "parent_share", F.col("n_rows") / F.sum("n_rows").over(sibling_window)
        )
        .select("depth", *EVENT_HIERARCHY, "n_rows", "parent_share", "avg_rating")
    )


def actor_religion_cube(spark: SparkSession, star_dir: str) -> DataFrame:
    """Build a cube of volume and mean rating over continent, actor type and religion category.

    ``omitted`` is the ``grouping_id`` bitmask, which distinguishes subtotals from null labels. Each
    rolled-up column sets a bit: 4 for continent, 2 for actor type and 1 for religion category.
    """
    cube_columns = ["continent", "acttypdesc", "relcat"]
    return (
        _event_subtotals(read_facts(spark, star_dir, *cube_columns), *cube_columns)
        .cube(*cube_columns)
        .agg(
            F.expr("int(grouping_id()) AS omitted"),
            F.sum("n").alias("n_rows"),
            _n_events(),
            F.sum("n_below_zero").alias("n_negative"),
            _avg_rating(),
        )
        .select(
            "omitted", *cube_columns, "n_rows", "n_events", "n_negative", "avg_rating"
        )
    )
