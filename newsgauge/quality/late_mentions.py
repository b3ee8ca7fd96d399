"""Count the mentions dropped by the same-day join and recover the late-arriving ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsgauge.operators.joins import skew_join
from newsgauge.operators.wide import (
    PAIR_JOIN_KEYS,
    filter_located_events,
    count_mentions,
)
from newsgauge.sources.tables import read_feeds


def join_events_as_of_mention_date(events: DataFrame, mentions: DataFrame) -> DataFrame:
    """As-of join daily mention counts to each event's latest delivery on or before that date.

    The result has ``n_mentions``, ``delivered`` (whether the event ever arrived), ``event_file_ts``
    and ``lag_days``. The last two are null if the event had not arrived by that date. Both feeds
    are pre-aggregated to one row per ID and date, so each ID's timestamp array is bounded by the
    number of days, regardless of duplicate deliveries.
    """
    deliveries_df = (
        events.groupBy(*PAIR_JOIN_KEYS)
        .agg(F.max("file_ts").alias("file_ts"))
        .groupBy("globaleventid")
        .agg(F.collect_list("file_ts").alias("stamps"))
    )
    # Force a sort-merge join: Spark may estimate two columns of a compressed feed as small enough
    # to broadcast, even though they cover every event.
    return (
        count_mentions(mentions)
        .join(deliveries_df.hint("merge"), "globaleventid", "left")
        .selectExpr(
            *PAIR_JOIN_KEYS,
            "n_mentions",
            "stamps IS NOT NULL AS delivered",
            "array_max(filter(stamps, stamp -> date(stamp) <= batch_date)) AS event_file_ts",
        )
        .selectExpr("*", "datediff(batch_date, date(event_file_ts)) AS lag_days")
    )


def late_mention_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily mentions by arrival status relative to their event. Only ``same_day`` ones are loaded."""
    status = F.expr("""CASE WHEN globaleventid IS NULL THEN 'no_id'
                WHEN NOT delivered THEN 'orphan'
                WHEN lag_days = 0 THEN 'same_day'
                WHEN lag_days > 0 THEN 'late'
                ELSE 'early' END AS status""")
    return (
        join_events_as_of_mention_date(*read_feeds(spark, data_dir))
        .groupBy("batch_date", status, F.expr("nullif(lag_days, 0) AS lag_days"))
        .agg(
            F.sum("n_mentions").alias("n_mentions"),
            F.count("globaleventid").alias("n_events"),
        )
    )


def recover_late_mentions(
    spark: SparkSession, data_dir: str, max_lag_days: int = 7
) -> DataFrame:
    """Join mentions with no same-day event to the event's latest delivery within ``max_lag_days``."""
    events, mentions = read_feeds(spark, data_dir)
    events = filter_located_events(events)
    event_columns = ["cntrycd", "day", "evntcd", "goldsteinscale"]
    late_keys_df = (
        join_events_as_of_mention_date(events, mentions)
        .filter(f"lag_days BETWEEN 1 AND {max_lag_days}")
        .select(*PAIR_JOIN_KEYS, "event_file_ts", "lag_days")
    )
    matched_events_df = skew_join(
        events.selectExpr("globaleventid", "file_ts AS event_file_ts", *event_columns),
        late_keys_df,
        ["globaleventid", "event_file_ts"],
    )
    mention_details_df = mentions.selectExpr(
        *PAIR_JOIN_KEYS, "file_ts AS mention_file_ts", "newsource", "evntname"
    )
    return skew_join(mention_details_df, matched_events_df, PAIR_JOIN_KEYS).selectExpr(
        "globaleventid",
        "mention_file_ts",
        "event_file_ts",
        "lag_days",
        *event_columns,
        "newsource",
        "evntname",
    )
