"""Build wide rows by cleaning raw events and mentions, joining them and looking up code labels.

A wide row represents one mention of one event. Inputs are not deduplicated, so duplicate events,
mentions and code table rows all fan out in the joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsgauge.model import UNKNOWN, WIDE_ROWS
from newsgauge.operators.joins import lookup_join, skew_join
from newsgauge.sources.tables import ByDimension

# Maps each actor 1 column to the actor 2 column used as its fallback when null.
FALLBACKS = {
    "cntrycd": "actor2countrycode",
    "actorname": "actor2name",
    "actcd": "actor2type1code",
    "relcd": "actor2religion1code",
}

# Events join only to mentions delivered on the same day.
PAIR_JOIN_KEYS = ("globaleventid", "batch_date")
EVENT_DETAILS = (
    "day",
    "month",
    "year",
    "evntcd",
    "actcd",
    "actorname",
    "cntrycd",
    "relcd",
    "goldsteinscale",
    "nummentions",
)
MENTION_DETAILS = ("evntname", "newsource")


def with_fallbacks(events: DataFrame) -> DataFrame:
    """Fill null actor 1 columns from actor 2. A row may end up with values from both actors."""
    return events.withColumns(
        {column: F.coalesce(column, fallback) for column, fallback in FALLBACKS.items()}
    )


def filter_located_events(events: DataFrame) -> DataFrame:
    """Apply the actor fallbacks and keep events where either actor has a country."""
    return with_fallbacks(events).filter("cntrycd IS NOT NULL")


def with_month_of_year(events: DataFrame) -> DataFrame:
    """Convert ``month`` from yyyyMM to MM."""
    return events.withColumn("month", F.substring("month", 5, 2))


def _select_and_fill_unknown(df: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    return df.selectExpr(*PAIR_JOIN_KEYS, *columns).fillna(UNKNOWN, list(columns))


def clean_events(events: DataFrame) -> DataFrame:
    """Select the wide row columns of events with a country, filling null attributes with ``UNKNOWN``."""
    return _select_and_fill_unknown(
        with_month_of_year(filter_located_events(events)), EVENT_DETAILS
    )


def clean_mentions(mentions: DataFrame) -> DataFrame:
    """Select each mention's join keys, article and outlet, filling null attributes with ``UNKNOWN``."""
    return _select_and_fill_unknown(mentions, MENTION_DETAILS)


def join_events_to_mentions(events: DataFrame, mentions: DataFrame) -> DataFrame:
    """Join events to their same-day mentions. A single story can heavily skew either feed."""
    has_id = "globaleventid IS NOT NULL"
    return skew_join(
        mentions.filter(has_id), events.filter(has_id), PAIR_JOIN_KEYS, both_skewed=True
    )


def count_mentions(mentions: DataFrame) -> DataFrame:
    """Return ``n_mentions`` per event ID and batch date, to count pairs without generating them."""
    return mentions.groupBy(*PAIR_JOIN_KEYS).agg(F.count("*").alias("n_mentions"))


def join_labels(df: DataFrame, code_tables: ByDimension) -> DataFrame:
    """Look up the labels for each code, dropping rows whose code is missing from its code table."""
    for dimension, code_table in code_tables.items():
        df = lookup_join(df, code_table, dimension.code)
    return df


def pairs_to_wide_rows(pairs: DataFrame, code_tables: ByDimension) -> DataFrame:
    """Label cleaned pairs and select the wide columns in schema order, followed by ``batch_date``.

    Labels account for most of a wide row's size, so do any shuffles before calling this.
    """
    return join_labels(pairs, code_tables).selectExpr(*WIDE_ROWS.columns, "batch_date")


def build_clean_pairs(events: DataFrame, mentions: DataFrame) -> DataFrame:
    """Clean and join the raw event and mention feeds. Both must include ``batch_date``."""
    return join_events_to_mentions(clean_events(events), clean_mentions(mentions))


def wide_rows(
    events: DataFrame, mentions: DataFrame, code_tables: ByDimension
) -> DataFrame:
    """Build wide rows from the raw event and mention feeds. Both must include ``batch_date``."""
    return pairs_to_wide_rows(build_clean_pairs(events, mentions), code_tables)
