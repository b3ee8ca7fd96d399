"""Predict, when an event first arrives, whether it will be widely covered."""

from __future__ import annotations

import math
from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from newsgauge.functions.parsing import parse_count, parse_rating
from newsgauge.model import EVENT_FEED
from newsgauge.sources.coverage import read_coverage
from newsgauge.sources.scratch import materialize_with_metrics
from newsgauge.sources.tables import read_table


def _features() -> dict[str, Column]:
    """Build feature columns from a raw event row. All are non-null and have low cardinality."""
    features = {}
    for count_col in ("numsources", "nummentions", "numarticles"):
        features[f"log_{count_col}"] = F.zeroifnull(
            F.round(F.log1p(parse_count(count_col)), 1)
        )
        features[f"no_{count_col}"] = F.isnull(parse_count(count_col))
    return {
        **features,
        "sources": F.least(F.zeroifnull(parse_count("numsources")), F.lit(10)),
        "intensity": F.zeroifnull(F.round(F.abs(parse_rating()))),
        "leads_article": F.expr("isrootevent <=> '1'"),
        "hostile": F.expr("(quadclass IN ('3', '4')) IS TRUE"),
        "two_actors": F.expr("actorname IS NOT NULL AND actor2name IS NOT NULL"),
    }


def predict_wide_coverage(
    spark: SparkSession,
    data_dir: str,
    train_before: date = date(2019, 2, 1),
    min_outlets: int = 5,
) -> DataFrame:
    """Predict the probability of wide coverage for events first delivered from ``train_before`` on.

    An event ``is_wide`` if at least ``min_outlets`` outlets ever cover it; such events weigh heavily
    in the ratings. The model is a logistic regression that uses only the event's earliest record.
    """
    features = _features()
    feature_names = list(features)
    earliest_records = (
        read_table(spark, data_dir, EVENT_FEED)
        .filter("globaleventid IS NOT NULL")
        .withColumns(features)
        .groupBy("globaleventid")
        .agg(F.expr(f"min(struct(file_ts, {', '.join(feature_names)})) AS first"))
        .selectExpr(
            "globaleventid",
            f"first.file_ts < TIMESTAMP_NTZ '{train_before}' AS is_training",
            *(f"double(first.{name}) AS {name}" for name in feature_names),
        )
    )
    outlet_counts = read_coverage(spark, data_dir).groupBy("globaleventid").count()
    events, class_counts = materialize_with_metrics(
        earliest_records.join(outlet_counts, "globaleventid", "left").selectExpr(
            "* EXCEPT (count)", f"coalesce(count, 0) >= {min_outlets} AS is_wide"
        ),
        wide=F.expr("count_if(is_training AND is_wide)"),
        narrow=F.expr("count_if(is_training AND NOT is_wide)"),
    )

    if class_counts["wide"] and class_counts["narrow"]:
        log_odds = _fit_log_odds_sql(events.filter("is_training"), feature_names)
    else:
        log_odds = (
            f"{math.log((class_counts['wide'] + 1) / (class_counts['narrow'] + 1))}D"
        )
    return events.filter("NOT is_training").selectExpr(
        "globaleventid", "is_wide", f"1 / (1 + exp(-({log_odds}))) AS probability"
    )


def _fit_log_odds_sql(train_df: DataFrame, feature_names: list[str]) -> str:
    """Fit a logistic regression and return its log-odds as a SQL expression.

    Identical rows are aggregated into one weighted row to keep iterations cheap.
    """
    weighted_df = train_df.groupBy(
        *feature_names, F.expr("double(is_wide) AS label")
    ).count()
    assembled = VectorAssembler(
        inputCols=feature_names, outputCol="features"
    ).transform(weighted_df)
    model = LogisticRegression(weightCol="count", regParam=0.01, tol=1e-4).fit(
        assembled
    )
    weights = model.coefficients.toArray().tolist()
    terms = (f"{weight}D * {name}" for weight, name in zip(weights, feature_names))
    return " + ".join([f"{model.intercept}D", *terms])
