"""Country imputation for events with a missing country, which the load would otherwise drop."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsgauge.functions.names import normalize_name
from newsgauge.functions.ordering import arg_max
from newsgauge.functions.text import event_country
from newsgauge.model import EVENT_FEED
from newsgauge.operators.joins import skew_join
from newsgauge.sources.coverage import read_coverage
from newsgauge.sources.scratch import materialize
from newsgauge.sources.tables import read_table


def impute_missing_country(
    spark: SparkSession, data_dir: str, train_before: date = date(2019, 2, 1)
) -> DataFrame:
    """Predict the country of events that lack one or were delivered on or after ``train_before``.

    The features are an event's actor names and the outlets that cover it. Each feature votes for
    its most frequent country in the training set, weighted by its accuracy there. Events with no
    feature seen in training fall back to the most frequent country overall. Rows with a non-null
    ``known_country`` can be used to evaluate the predictions.
    """
    feed = read_table(spark, data_dir, EVENT_FEED).filter("globaleventid IS NOT NULL")
    is_before_cutoff = F.expr(f"min(file_ts) < TIMESTAMP_NTZ '{train_before}' AS early")
    events = materialize(
        feed.groupBy("globaleventid")
        .agg(F.min(event_country()).alias("known_country"), is_before_cutoff)
        .selectExpr(
            "* EXCEPT (early)", "early AND known_country IS NOT NULL AS is_training"
        )
    )
    outlets = read_coverage(spark, data_dir).selectExpr(
        "globaleventid", "'outlet'", "outlet"
    )
    raw_features = _actor_name_features(feed).union(outlets)
    features = materialize(
        skew_join(raw_features, events, ["globaleventid"], skewed_like=feed)
    )

    # Weight each feature by the negative log of its smoothed training error rate.
    votes = (
        features.filter("is_training")
        .groupBy("kind", "clue", "known_country")
        .count()
        .groupBy("kind", "clue")
        .agg(
            arg_max("known_country", "count").alias("vote"),
            F.expr(
                "ln((sum(count) + 0.5D) / (sum(count) - max(count) + 0.25D)) AS weight"
            ),
        )
    )
    predictions = (
        skew_join(features.filter("NOT is_training"), votes, ["kind", "clue"])
        .groupBy("globaleventid", "vote")
        .agg(F.expr("sum(cast(weight AS decimal(8,6))) AS support"))
        .groupBy("globaleventid")
        .agg(arg_max("vote", "support").alias("vote"))
    )
    country_counts = events.filter("is_training").groupBy("known_country").count()
    fallback_country = country_counts.select(arg_max("known_country", "count")).first()[
        0
    ]
    return (
        events.filter("NOT is_training")
        .join(predictions, "globaleventid", "left")
        .select(
            "globaleventid",
            "known_country",
            F.coalesce("vote", F.lit(fallback_country)).alias("predicted_country"),
        )
    )


def _actor_name_features(feed: DataFrame) -> DataFrame:
    """Extract actor names, tagged by role because the lead actor's country takes precedence."""
    unpivot_actors = (
        "stack(2, 'lead', nvl(actorname, actor2name), 'other', nvl2(actorname, actor2name, NULL))"
        " AS (kind, name)"
    )
    return (
        feed.selectExpr("globaleventid", unpivot_actors)
        .filter("name IS NOT NULL")
        .select(
            "globaleventid",
            "kind",
            F.coalesce(normalize_name(F.col("name")), "name").alias("clue"),
        )
        .distinct()
    )
