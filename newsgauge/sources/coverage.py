"""Reader for event coverage by news outlet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from newsgauge.functions.text import normalize_outlet
from newsgauge.model import MENTION_FEED
from newsgauge.sources.tables import read_table


def read_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the distinct ``(globaleventid, outlet)`` pairs from the mention feed.

    Each event has at most one row per outlet, regardless of its mention count.
    """
    mentions_df = read_table(spark, data_dir, MENTION_FEED)
    valid_df = mentions_df.filter("globaleventid IS NOT NULL AND trim(newsource) != ''")
    return valid_df.select(
        "globaleventid", normalize_outlet().alias("outlet")
    ).distinct()
