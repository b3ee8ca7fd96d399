"""Forecast each country's mean rating one day ahead."""

from __future__ import annotations

from datetime import date

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsgauge.functions.ratings import mean_from_totals, rating_sum
from newsgauge.model import RATING, Period
from newsgauge.sources.scratch import materialize_with_metrics
from newsgauge.sources.star import read_facts_in_period

# Lookback windows, in days. Each window's deviation from the long-run level is a model feature.
RECENT_DAYS = (1, 3, 7, 28)

# Prior weight, as a pseudo-count of events, that shrinks small-sample means toward their prior.
PRIOR_EVENTS = 5


def forecast_country_stability(
    spark: SparkSession,
    star_dir: str,
    train_before: date = date(2019, 4, 1),
    period: Period | None = None,
) -> DataFrame:
    """Return the forecast and actual mean rating per country and day from ``train_before`` on.

    The forecast is the country's long-run level plus a weighted sum of recent deviations from it.
    The weights come from one regression pooled over all countries' training days. Each forecast
    uses only earlier days. ``baseline`` is the training mean, included as a benchmark.
    """
    feature_names = [f"departure_{days}" for days in RECENT_DAYS]
    is_training = f"event_date < DATE '{train_before}'"
    daily_df, metrics = materialize_with_metrics(
        _with_history_features(
            _daily_country_totals(spark, star_dir, period), is_training
        ),
        training_days=F.expr(f"count_if({is_training})"),
    )

    weights = [0.0] * len(feature_names)
    if metrics["training_days"]:
        label = "event_total / n_events - level AS label"
        train_df = daily_df.filter(is_training).selectExpr("*", label)
        assembled = VectorAssembler(
            inputCols=feature_names, outputCol="features"
        ).transform(train_df)
        regression = LinearRegression(
            weightCol="n_events", regParam=0.01, solver="normal"
        )
        weights = regression.fit(assembled).coefficients.toArray().tolist()

    adjustment = " + ".join(
        f"{weight}D * {name}" for weight, name in zip(weights, feature_names)
    )
    return daily_df.filter(f"NOT {is_training} AND baseline IS NOT NULL").selectExpr(
        "cntrycd",
        "event_date",
        "n_rows",
        "actual",
        "baseline",
        f"level + {adjustment} AS forecast",
    )


def _daily_country_totals(
    spark: SparkSession, star_dir: str, period: Period
) -> DataFrame:
    """Aggregate mention-level and event-level totals per country and day.

    History features count each event once, so one viral story doesn't bias forecasts for weeks.
    """
    return (
        read_facts_in_period(spark, star_dir, period, "cntrycd", rated=True)
        .groupBy("cntrycd", "event_date", "globaleventid", RATING)
        .agg(F.count("*").alias("n"), rating_sum().alias("total"))
        .groupBy("cntrycd", "event_date")
        .agg(
            F.sum("n").alias("n_rows"),
            F.sum("total").alias("total"),
            F.count("*").alias("n_events"),
            rating_sum().cast("double").alias("event_total"),
        )
    )


def _with_history_features(days: DataFrame, is_training: str) -> DataFrame:
    def trailing_sum(column: str, lookback: int | str) -> str:
        frame = f"ORDER BY unix_date(event_date) RANGE BETWEEN {lookback} PRECEDING AND 1 PRECEDING"
        return f"coalesce(sum({column}) OVER (PARTITION BY cntrycd {frame}), 0)"

    def smoothed_deviation(prior: str, lookback: int | str) -> str:
        total = trailing_sum("event_total", lookback)
        count = trailing_sum("n_events", lookback)
        return f"({total} - {prior} * {count}) / ({count} + {PRIOR_EVENTS})"

    def training_sum(column: str) -> str:
        return f"sum(if({is_training}, {column}, NULL)) OVER (PARTITION BY cntrycd)"

    return days.withColumns(
        {
            "actual": mean_from_totals("total", "n_rows"),
            "baseline": mean_from_totals(training_sum("total"), training_sum("n_rows")),
            "level": F.expr(smoothed_deviation("0", "UNBOUNDED")),
        }
    ).selectExpr(
        "*",
        *(f"{smoothed_deviation('level', n)} AS departure_{n}" for n in RECENT_DAYS),
    )
