"""Reports on news outlet coverage and its effect on country ratings.

These read the feeds because the fact table has no outlet column. An outlet covers an event if it
mentions the event at least once, on any day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from newsgauge.functions.ordering import arg_max
from newsgauge.functions.parsing import parse_rating
from newsgauge.functions.ratings import mean_from_totals, rating_sum
from newsgauge.functions.text import event_country
from newsgauge.model import EVENT_FEED
from newsgauge.operators.similarity import find_similar_sets
from newsgauge.sources.coverage import read_coverage
from newsgauge.sources.scratch import materialize
from newsgauge.sources.tables import read_table


def _country_outlet_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate event counts, version counts and rating totals per country and outlet.

    An event redelivered with a different rating has one version per rating. Versions are
    pre-aggregated before the join with outlet coverage to avoid fan-out.
    """
    event_totals = (
        read_table(spark, data_dir, EVENT_FEED)
        .select(
            "globaleventid",
            event_country().alias("cntrycd"),
            parse_rating().alias("rating"),
        )
        .filter("cntrycd IS NOT NULL")
        .distinct()
        .groupBy("globaleventid", "cntrycd")
        .agg(
            F.count("*").alias("n_versions"),
            F.count("rating").alias("n_rated"),
            rating_sum("rating").alias("total"),
        )
    )
    # Force a sort-merge join: compression and column pruning make the feed look small enough to
    # broadcast, but it contains every event.
    return (
        read_coverage(spark, data_dir)
        .join(event_totals.hint("merge"), "globaleventid")
        .groupBy("cntrycd", "outlet")
        .agg(
            F.count("*").alias("n_ids"),
            F.sum("n_versions").alias("n_versions"),
            F.sum("n_rated").alias("n_rated"),
            rating_sum("total").alias("total"),
        )
    )


def outlet_coverage_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each outlet's event count, mean rating and most covered country."""
    return (
        _country_outlet_totals(spark, data_dir)
        .groupBy("outlet")
        .agg(
            F.sum("n_versions").alias("n_events"),
            F.count("*").alias("n_countries"),
            mean_from_totals("sum(total)", "sum(n_rated)").alias("avg_rating"),
            arg_max("cntrycd", "n_versions").alias("top_country"),
            F.expr("max(n_versions) / sum(n_versions) AS top_share"),
        )
    )


def outlet_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how concentrated each country's coverage is among outlets.

    ``concentration`` is the Herfindahl-Hirschman index (the sum of squared outlet shares), and
    ``outlets_for_half`` is the minimum number of outlets that account for half of the reports.
    Outlets with equal event counts are grouped into one tier, which keeps the running sum's window
    partition small even for a country with many outlets.
    """
    country_window = Window.partitionBy("cntrycd")
    tier_reports = F.expr("sum(size * n_outlets)")
    tiers = (
        _country_outlet_totals(spark, data_dir)
        .groupBy("cntrycd", F.col("n_ids").alias("size"))
        .agg(F.count("*").alias("n_outlets"), F.min("outlet").alias("outlet"))
        .withColumns(
            {
                "n_reports": tier_reports.over(country_window),
                "through_tier": tier_reports.over(
                    country_window.orderBy(F.desc("size"))
                ),
            }
        )
    )
    reports_needed = (
        "greatest(0, (n_reports + 1) div 2 - (through_tier - size * n_outlets))"
    )
    outlets_needed = f"least(n_outlets, ({reports_needed} + size - 1) div size)"
    return tiers.groupBy("cntrycd", "n_reports").agg(
        F.expr("sum(n_outlets) AS n_outlets"),
        F.expr("sum(n_outlets * pow(size / n_reports, 2)) AS concentration"),
        F.expr(f"sum({outlets_needed}) AS outlets_for_half"),
        arg_max("outlet", "size").alias("top_outlet"),
    )


def outlet_overlap_pairs(
    spark: SparkSession, data_dir: str, min_shared: int = 3, min_percent: int = 10
) -> DataFrame:
    """Find outlet pairs with overlapping coverage, since syndication inflates mention counts.

    A pair is returned if it shares at least ``min_shared`` events and the Jaccard similarity of
    its event sets is at least ``min_percent`` percent.
    """
    memberships = read_coverage(spark, data_dir).toDF("item", "owner")
    return find_similar_sets(memberships, min_shared, min_percent).selectExpr(
        "a AS outlet_a",
        "b AS outlet_b",
        "n_a",
        "n_b",
        "n_shared",
        "n_shared / (n_a + n_b - n_shared) AS overlap",
    )


def outlet_adjusted_stability(
    spark: SparkSession, data_dir: str, iterations: int = 10, shrinkage: int = 10
) -> DataFrame:
    """Return each country's rating adjusted for outlet bias toward positive or negative news.

    A report's rating is modelled as a country effect (``level``) plus an outlet bias (``slant``),
    fitted by alternating least squares. ``shrinkage`` regularizes the bias of small outlets toward
    0. The fit needs only a count and a sum per country and outlet, so the feeds are read once and
    no window partition has more rows than there are outlets.
    """
    rated_totals = _country_outlet_totals(spark, data_dir).filter("n_rated > 0")
    model_input = materialize(
        rated_totals.selectExpr("cntrycd", "outlet", "n_rated AS n", "total")
    )
    country_window = "OVER (PARTITION BY cntrycd)"
    outlet_window = "OVER (PARTITION BY outlet)"
    country_effect = F.expr(
        f"sum(double(total) - n * slant) {country_window} / sum(n) {country_window}"
    )
    regularized_count = f"sum(n) {outlet_window} + {shrinkage}"
    outlet_bias = F.expr(
        f"sum(double(total) - n * level) {outlet_window} / ({regularized_count})"
    )
    fitted = model_input.withColumn("slant", F.lit(0.0))
    for _ in range(iterations - 1):
        fitted = fitted.withColumn("level", country_effect).withColumn(
            "slant", outlet_bias
        )
    return fitted.groupBy("cntrycd").agg(
        F.sum("n").alias("n_reports"),
        mean_from_totals("sum(total)", "sum(n)").alias("avg_rating"),
        F.expr("sum(double(total) - n * slant) / sum(n) AS adjusted_rating"),
    )
