"""Stability time series: rolling averages, anomalies, negative streaks, trends and change points.

The facts are first aggregated to one row per location and day or week. All windows and joins run
on those series, whose size depends on the date range and the location dimension, not the facts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from newsgauge.functions.dates import week_start
from newsgauge.functions.ordering import arg_max
from newsgauge.functions.ratings import (
    ROUNDED_TYPE,
    mean_from_totals,
    rounded_mean_rating,
)
from newsgauge.model import Period
from newsgauge.operators.ranking import top_per_group
from newsgauge.sources.scratch import materialize_with_metrics
from newsgauge.sources.star import read_country_days, read_facts_in_period

TRAILING_DAYS = (7, 28)

# Splits whose squared errors are within this tolerance are treated as tied.
SPLIT_TOLERANCE = 1e-9


def _country_date_window() -> WindowSpec:
    return Window.partitionBy("cntrycd").orderBy("day_number")


def rolling_country_stability(
    spark: SparkSession, star_dir: str, period: Period | None = None
) -> DataFrame:
    """Compute daily and trailing 7- and 28-day mean ratings per country, including empty days."""
    daily_df, day_range = materialize_with_metrics(
        read_country_days(spark, star_dir, period).drop("event_date", "avg_rating"),
        first=F.expr("coalesce(min(day_number), 0)"),
        last=F.expr("coalesce(max(day_number), 0)"),
    )
    date_spine = (
        f"explode(sequence({day_range['first']}, {day_range['last']})) AS day_number"
    )
    series_df = (
        daily_df.select("cntrycd")
        .distinct()
        .selectExpr("cntrycd", date_spine)
        .join(daily_df, ["cntrycd", "day_number"], "left")
        .fillna(0, ["n_rows"])
    )
    for n_days in TRAILING_DAYS:
        trailing_window = _country_date_window().rowsBetween(1 - n_days, 0)
        series_df = series_df.withColumns(
            {
                f"n_{n_days}": F.sum("n_rows").over(trailing_window),
                f"total_{n_days}": F.sum("total").over(trailing_window),
            }
        )
    return series_df.select(
        "cntrycd",
        F.date_from_unix_date("day_number").alias("event_date"),
        "n_rows",
        *(f"n_{n_days}" for n_days in TRAILING_DAYS),
        mean_from_totals("total", "n_rows").alias("avg_rating"),
        *(
            mean_from_totals(f"total_{n}", f"n_{n}").alias(f"avg_{n}")
            for n in TRAILING_DAYS
        ),
    )


def weekly_region_trend(
    spark: SparkSession, star_dir: str, period: Period | None = None
) -> DataFrame:
    """Compute volume, rating and week-over-week change per region and week (Monday to Sunday)."""
    region_cols = ["continent", "region"]
    weekly_window = Window.partitionBy(*region_cols).orderBy(F.unix_date("week_start"))
    prev_week_window = weekly_window.rangeBetween(-7, -7)
    rating_change = F.col("avg_rating") - F.max("avg_rating").over(prev_week_window)
    return (
        read_facts_in_period(spark, star_dir, period, *region_cols, rated=True)
        .withColumn("week_start", week_start("event_date"))
        .groupBy(*region_cols, "week_start")
        .agg(
            F.weekofyear("week_start").alias("calendarweek"),
            F.count("*").alias("n_rows"),
            F.count_distinct("globaleventid").alias("n_events"),
            rounded_mean_rating().alias("avg_rating"),
        )
        .withColumns(
            {
                "rating_change": rating_change.cast(ROUNDED_TYPE),
                "volume_ratio": F.col("n_rows")
                / F.max("n_rows").over(prev_week_window),
            }
        )
    )


def stability_shocks(
    spark: SparkSession,
    star_dir: str,
    period: Period | None = None,
    history_days: int = 28,
    min_history: int = 7,
    min_spread: float = 0.01,
    threshold: float = -2.5,
) -> DataFrame:
    """Find days when the rolling z-score of a country's mean rating is below ``threshold``."""
    history_window = _country_date_window().rangeBetween(-history_days, -1)
    return (
        read_country_days(spark, star_dir, period)
        .select(
            "cntrycd",
            "event_date",
            "avg_rating",
            F.count("*").over(history_window).cast("int").alias("n_history"),
            F.avg("avg_rating").over(history_window).alias("baseline"),
            F.stddev_samp("avg_rating").over(history_window).alias("spread"),
        )
        .selectExpr("*", "try_divide(avg_rating - baseline, spread) AS z_score")
        .filter(
            f"n_history >= {min_history} AND spread > {min_spread} AND z_score < {threshold}"
        )
    )


def unrest_spells(
    spark: SparkSession, star_dir: str, period: Period | None = None, min_days: int = 3
) -> DataFrame:
    """Find each country's streaks of consecutive days with a negative mean rating."""
    # Gaps and islands: the day number minus the row number is constant within a streak.
    streak_id = F.col("day_number") - F.row_number().over(_country_date_window())
    return (
        read_country_days(spark, star_dir, period)
        .filter("total < 0")
        .withColumn("spell", streak_id)
        .groupBy("cntrycd", "spell")
        .agg(
            F.min("event_date").alias("first_date"),
            F.max("event_date").alias("last_date"),
            F.expr("int(count(*)) AS n_days"),
            F.sum("n_rows").alias("n_rows"),
            mean_from_totals("sum(total)", "sum(n_rows)").alias("avg_rating"),
            arg_max("event_date", "-avg_rating").alias("worst_date"),
        )
        .filter(f"n_days >= {min_days}")
        .drop("spell")
    )


def country_stability_trend(
    spark: SparkSession, star_dir: str, period: Period | None = None, min_days: int = 3
) -> DataFrame:
    """Return the slope and last fitted value of a linear regression on daily means per country."""
    slope = (
        "if(min(avg_rating) = max(avg_rating), 0D, regr_slope(avg_rating, day_number))"
    )
    days_from_mean = "max(day_number) - avg(day_number)"
    return (
        read_country_days(spark, star_dir, period)
        .groupBy("cntrycd")
        .agg(
            F.expr("int(count(*)) AS n_days"),
            F.expr(f"{slope} AS slope"),
            F.expr("max(event_date) AS last_date"),
            F.expr(f"avg(avg_rating) + {slope} * ({days_from_mean}) AS last_fitted"),
        )
        .filter(f"n_days >= {min_days}")
    )


def country_stability_correlation(
    spark: SparkSession, star_dir: str, period: Period | None = None, min_days: int = 7
) -> DataFrame:
    """Compute the Pearson correlation of daily means for each country pair, over their shared days.

    Expanding into two correlated countries does not diversify risk. The result has one row per
    pair, so its size is bounded by the location dimension and doesn't grow with the fact table.
    """
    daily_df = read_country_days(spark, star_dir, period)

    def alias_columns(side: str) -> DataFrame:
        return daily_df.selectExpr(
            "event_date", f"cntrycd AS country_{side}", f"avg_rating AS {side}"
        )

    pearson = "try_divide(covar_pop(a, b), stddev_pop(a) * stddev_pop(b))"
    both_have_variance = "min(a) < max(a) AND min(b) < max(b)"
    return (
        alias_columns("a")
        .join(alias_columns("b"), "event_date")
        .filter("country_a < country_b")
        .groupBy("country_a", "country_b")
        .agg(
            F.expr("int(count(*)) AS n_days"),
            F.expr(
                f"if({both_have_variance}, greatest(-1D, least(1D, {pearson})), NULL) AS correlation"
            ),
        )
        .filter(f"n_days >= {min_days}")
    )


def stability_turning_point(
    spark: SparkSession, star_dir: str, period: Period | None = None, min_run: int = 5
) -> DataFrame:
    """Find the change point that best splits each country's daily means into two segments.

    A split's squared error is a constant minus the between-segment sum of squares, so cumulative
    sums can score every split in one pass.
    """
    preceding_window = _country_date_window().rowsBetween(Window.unboundedPreceding, -1)
    country_window = Window.partitionBy("cntrycd")
    splits_df = (
        read_country_days(spark, star_dir, period)
        .withColumns(
            {
                "days_before": F.count("*").over(preceding_window).cast("int"),
                "sum_before": F.sum("avg_rating").over(preceding_window),
                "n_days": F.count("*").over(country_window).cast("int"),
                "sum_all": F.sum("avg_rating").over(country_window),
            }
        )
        .selectExpr(
            "cntrycd",
            "event_date AS turning_date",
            "days_before",
            "n_days - days_before AS days_after",
            "try_divide(sum_before, days_before) AS avg_before",
            "(sum_all - sum_before) / (n_days - days_before) AS avg_after",
        )
        .filter(f"days_before >= {min_run} AND days_after >= {min_run}")
    )
    split_score = F.expr(
        "pow(avg_before - avg_after, 2) * days_before * days_after / (days_before + days_after)"
    )
    score_gap = F.max(split_score).over(country_window) - split_score
    best_df = splits_df.withColumn("shortfall", score_gap).filter(
        f"shortfall <= {SPLIT_TOLERANCE}"
    )
    return top_per_group(best_df, ["cntrycd"], ["turning_date"], 1).select(
        splits_df.columns
    )
