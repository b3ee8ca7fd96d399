"""Stability reports by location: mean ratings, rating distributions and rankings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from newsgauge.functions.dates import key_in_period
from newsgauge.functions.ratings import (
    ROUNDED_TYPE,
    mean_from_totals,
    rating_sum,
    rounded_mean_from_totals,
    rounded_mean_rating,
)
from newsgauge.model import RATING, Period
from newsgauge.reports.levels import PLACE_LEVELS, level_columns
from newsgauge.sources.star import read_facts, read_facts_in_period

PERCENTILES = (5, 25, 50, 75, 95)


def stability_by_continent(
    spark: SparkSession, star_dir: str, year: int = 2019, month: int = 2
) -> DataFrame:
    """Build the main report: mean rating and mention count per continent for one month."""
    return (
        read_facts_in_period(spark, star_dir, Period.month(year, month), "continent")
        .groupBy("continent")
        .agg(
            rounded_mean_rating().alias("avg_rating"),
            F.count("evnt_cnt").alias("n_rows"),
        )
    )


def stability_comparison(
    spark: SparkSession,
    star_dir: str,
    level: str = "country",
    period_a: Period = Period.month(2019, 1),
    period_b: Period = Period.month(2019, 2),
) -> DataFrame:
    """Return each location's mean rating in two periods (usually months) and the change (b - a)."""
    location_columns = level_columns(PLACE_LEVELS, level)
    in_a = key_in_period("date_key", period_a)
    in_b = key_in_period("date_key", period_b)
    return (
        read_facts(
            spark, star_dir, *location_columns, rated=True, periods=[period_a, period_b]
        )
        .withColumns(
            {"a": F.when(in_a, F.col(RATING)), "b": F.when(in_b, F.col(RATING))}
        )
        .groupBy(*location_columns)
        .agg(
            F.count("a").alias("n_a"),
            F.count("b").alias("n_b"),
            rounded_mean_rating("a").alias("avg_a"),
            rounded_mean_rating("b").alias("avg_b"),
        )
        .selectExpr("*", f"cast(avg_b - avg_a AS {ROUNDED_TYPE}) AS change")
    )


def stability_change_significance(
    spark: SparkSession,
    star_dir: str,
    period_a: Period = Period.month(2019, 1),
    period_b: Period = Period.month(2019, 2),
    min_events: int = 10,
) -> DataFrame:
    """Test the significance of each country's change in mean rating between two periods.

    Mentions of the same event share its rating, so they are not independent observations. Standard
    errors are therefore clustered by event, and a change driven by one heavily covered event gets
    a small ``z_score``. Countries need at least ``min_events`` events in each period.
    """
    in_a = key_in_period("date_key", period_a)
    in_b = key_in_period("date_key", period_b)
    period_labels = F.array_compact(F.array(F.when(in_a, "a"), F.when(in_b, "b")))
    # Sum of squared per-event residuals (total - mean * n), expanded to compute in a single pass.
    sum_of_squares = "greatest(0D, totals_squared - 2 * mean * products + mean * mean * sizes_squared)"
    return (
        read_facts(spark, star_dir, "cntrycd", rated=True, periods=[period_a, period_b])
        .withColumn("side", F.explode(period_labels))
        .groupBy("cntrycd", "side", "globaleventid")
        .agg(F.count("*").alias("n"), rating_sum().alias("total"))
        .groupBy("cntrycd", "side")
        .agg(
            F.expr("count(*) AS events"),
            F.expr("sum(n) AS n_rows"),
            mean_from_totals("sum(total)", "sum(n)").alias("mean"),
            F.expr("sum(pow(total, 2)) AS totals_squared"),
            F.expr("sum(double(total) * n) AS products"),
            F.expr("sum(pow(n, 2)) AS sizes_squared"),
        )
        .filter(f"events >= {max(min_events, 2)}")
        .selectExpr(
            "*",
            f"{sum_of_squares} / pow(n_rows, 2) * events / (events - 1) AS variance",
        )
        .groupBy("cntrycd")
        .agg(
            F.expr("max(events) FILTER (WHERE side = 'a') AS events_a"),
            F.expr("max(events) FILTER (WHERE side = 'b') AS events_b"),
            F.expr("sum(if(side = 'a', -mean, mean)) AS change"),
            F.expr("sqrt(sum(variance)) AS standard_error"),
        )
        .filter("events_a IS NOT NULL AND events_b IS NOT NULL")
        .selectExpr("*", "try_divide(change, standard_error) AS z_score")
    )


def country_stability_ranking(
    spark: SparkSession, star_dir: str, period: Period | None = None
) -> DataFrame:
    """Rank countries from most to least stable per month, with the month-over-month rank change."""
    rank_window = Window.partitionBy("year_month").orderBy(F.desc("avg_rating"))
    month_index = F.expr("year_month div 100 * 12 + year_month % 100")
    prev_month_window = (
        Window.partitionBy("cntrycd").orderBy(month_index).rangeBetween(-1, -1)
    )
    return (
        read_facts_in_period(spark, star_dir, period, "cntrycd", rated=True)
        .groupBy("year_month", "cntrycd")
        .agg(F.count("*").alias("n_rows"), rounded_mean_rating().alias("avg_rating"))
        .withColumn("stability_rank", F.rank().over(rank_window))
        .withColumn(
            "places_gained",
            F.max("stability_rank").over(prev_month_window) - F.col("stability_rank"),
        )
    )


def rating_distribution(
    spark: SparkSession, star_dir: str, period: Period | None = None
) -> DataFrame:
    """Compute exact percentiles and the standard deviation of ratings per country and month.

    The mean alone hides polarised coverage. Ratings have one decimal place, so any group reduces
    to a small histogram, from which percentiles are computed without sorting the fact rows.
    """
    group_window = Window.partitionBy("cntrycd", "year_month")
    histogram = (
        read_facts_in_period(spark, star_dir, period, "cntrycd", rated=True)
        .groupBy("cntrycd", "year_month", F.col(RATING).alias("rating"))
        .agg(F.count("*").alias("n"))
        .withColumns(
            {
                "n_rows": F.sum("n").over(group_window),
                "total": F.expr("sum(rating * n)").over(group_window),
                "at_or_below": F.sum("n").over(group_window.orderBy("rating")),
            }
        )
        .withColumn(
            "deviation",
            mean_from_totals("rating", "1") - mean_from_totals("total", "n_rows"),
        )
    )
    return histogram.groupBy("cntrycd", "year_month", "n_rows").agg(
        *(
            F.expr(
                f"min(rating) FILTER (WHERE at_or_below * 100 >= n_rows * {p}) AS p{p:02}"
            )
            for p in PERCENTILES
        ),
        F.expr("sqrt(sum(n * deviation * deviation) / n_rows) AS spread"),
        F.expr("sum(if(rating < 0, n, 0)) / n_rows AS negative_share"),
    )


def mention_weight_bias(
    spark: SparkSession, star_dir: str, period: Period | None = None
) -> DataFrame:
    """Compare the mention-weighted and unweighted mean event rating per country and month."""
    return (
        read_facts_in_period(spark, star_dir, period, "cntrycd", rated=True)
        .groupBy("cntrycd", "year_month", "globaleventid", RATING)
        .agg(F.count("*").alias("n"), rating_sum().alias("total"))
        .groupBy("cntrycd", "year_month")
        .agg(
            F.sum("n").alias("n_rows"),
            F.count_distinct("globaleventid").alias("n_events"),
            rounded_mean_from_totals("sum(total)", "sum(n)").alias("avg_by_mention"),
            rounded_mean_rating().alias("avg_by_event"),
        )
        .selectExpr(
            "*",
            f"cast(avg_by_mention - avg_by_event AS {ROUNDED_TYPE}) AS bias",
            "avg_by_mention * avg_by_event < 0 AS sign_flips",
        )
    )
