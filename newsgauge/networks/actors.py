"""Graph of named actors, where each event is an edge from its first actor to its second."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsgauge.functions.parsing import parse_rating
from newsgauge.model import EVENT_FEED
from newsgauge.operators.graph import find_nearest_origins, page_rank
from newsgauge.sources.scratch import materialize
from newsgauge.sources.tables import read_table


def _read_actor_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    events = read_table(spark, data_dir, EVENT_FEED).filter("actorname != actor2name")
    return events.selectExpr("actorname AS a", "actor2name AS b", "goldsteinscale")


def actor_influence_rank(
    spark: SparkSession, data_dir: str, iterations: int = 20
) -> DataFrame:
    """Score each actor's influence with PageRank, weighting directed edges by event count."""
    edges = (
        _read_actor_interactions(spark, data_dir)
        .groupBy("a", "b")
        .agg(F.count("*").alias("weight"))
    )
    return page_rank(edges, iterations).withColumnRenamed("node", "actor")


def conflict_exposure_hops(
    spark: SparkSession, data_dir: str, gravest_rating: float = -9
) -> DataFrame:
    """Return each actor's shortest distance over hostile edges to an actor in a severe event.

    An edge is hostile if any event between its two actors is rated below 0. An event is severe if
    it is rated at or below ``gravest_rating``. ``hops`` is null when no such path exists.
    """
    hostile_edges = materialize(
        _read_actor_interactions(spark, data_dir)
        .withColumn("rating", parse_rating())
        .filter("rating < 0")
        .selectExpr("stack(2, a, b, b, a) AS (a, b)", "rating")
        .groupBy("a", "b")
        .agg(F.min("rating").alias("worst"))
    )
    origins = hostile_edges.filter(f"worst <= {gravest_rating}").selectExpr("a AS node")
    return (
        hostile_edges.selectExpr("a AS node")
        .distinct()
        .join(
            find_nearest_origins(hostile_edges.select("a", "b"), origins),
            "node",
            "left",
        )
        .selectExpr("node AS actor", "hops", "origin AS nearest_origin")
    )
