"""Country graph, where each event is an edge from its first actor's country to its second's."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsgauge.functions.parsing import parse_rating
from newsgauge.functions.ratings import mean_rating
from newsgauge.model import COUNTRY_CODES, EVENT_FEED
from newsgauge.operators.communities import find_communities
from newsgauge.operators.joins import lookup_join
from newsgauge.sources.tables import read_table


def _read_country_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return (
        read_table(spark, data_dir, EVENT_FEED)
        .filter("cntrycd != actor2countrycode")
        .withColumn("rating", parse_rating())
        .selectExpr(
            "cntrycd AS from_country", "actor2countrycode AS to_country", "rating"
        )
    )


def country_pair_relations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate events per directed country pair, adding metrics for the reverse direction."""
    pair_window = (
        "OVER (PARTITION BY least(from_country, to_country), greatest(from_country, to_country)"
        " ORDER BY from_country)"
    )

    def get_reverse_metric(column: str) -> str:
        return f"coalesce(lead({column}) {pair_window}, lag({column}) {pair_window})"

    return (
        _read_country_interactions(spark, data_dir)
        .groupBy("from_country", "to_country")
        .agg(
            F.count("*").alias("n_events"),
            F.expr("count_if(rating < 0) AS n_hostile"),
            mean_rating("rating").alias("avg_rating"),
        )
        .selectExpr(
            "*",
            f"coalesce({get_reverse_metric('n_events')}, 0) AS reverse_events",
            f"{get_reverse_metric('avg_rating')} AS reverse_avg_rating",
        )
    )


def country_blocs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the countries in the code table into cooperating blocs using community detection.

    Edges are weighted by the number of positively rated events between two countries. Each bloc is
    identified by its smallest country code.
    """
    country_codes = read_table(spark, data_dir, COUNTRY_CODES).select("cntrycd")
    positive_events = _read_country_interactions(spark, data_dir).filter("rating > 0")
    for key in ("from_country", "to_country"):
        positive_events = lookup_join(
            positive_events, country_codes.toDF(key), key, "left_semi"
        )
    edges = positive_events.selectExpr(
        "from_country AS a", "to_country AS b", "1 AS weight"
    )
    return find_communities(edges).toDF("cntrycd", "weight", "bloc")
