"""Clustering of events into stories based on shared articles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsgauge.model import MENTION_FEED
from newsgauge.operators.graph import connected_components, build_star_edges
from newsgauge.operators.joins import skew_join
from newsgauge.sources.scratch import materialize
from newsgauge.sources.tables import read_table


def story_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each mentioned event to a story, identified by its smallest event id.

    A story is a connected component of events linked by shared articles. The feed is scanned once,
    and article URLs are hashed with SHA-256 before the shuffle.
    """
    mention_counts = materialize(
        read_table(spark, data_dir, MENTION_FEED)
        .filter("globaleventid IS NOT NULL")
        .groupBy(
            F.expr("unhex(sha2(evntname, 256)) AS article"),
            F.expr("globaleventid AS node"),
        )
        .count()
    )
    components = connected_components(
        build_star_edges(mention_counts, ["article"], "node")
    )
    events = materialize(
        mention_counts.groupBy("node")
        .agg(F.sum("count").alias("count"))
        .join(components, "node", "left")
        .selectExpr(
            "node AS globaleventid", "coalesce(component, node) AS story_id", "count"
        )
    )
    stories = events.groupBy("story_id").agg(
        F.count("*").alias("story_events"), F.sum("count").alias("story_mentions")
    )
    return skew_join(events, stories, ["story_id"]).select(
        "globaleventid", "story_id", "story_events", "story_mentions"
    )
