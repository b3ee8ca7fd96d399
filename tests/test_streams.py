"""Test that final stream output is independent of arrival order, batching and restarts."""

import time
from datetime import datetime
from pathlib import Path

import pytest

from newsgauge.model import (
    EVENT_FEED,
    MENTION_FEED,
)
from newsgauge.streaming import countries, mentions, sql
from tests.compare import (
    assert_matches_sql,
    assert_same_rows,
    watching_writes,
)
from tests.tables import append_rows, event, mention, staging_line

REFERENCE_SQL = {
    countries.stream_hourly_stability: sql.HOURLY_STABILITY,
    countries.stream_conflict_alerts: sql.CONFLICT_ALERTS,
    mentions.stream_dedupe_mentions: sql.DISTINCT_MENTIONS,
    mentions.stream_coverage_waves: sql.COVERAGE_WAVES,
    mentions.stream_breaking_events: sql.BREAKING_EVENTS,
}
parametrize_streams = pytest.mark.parametrize(
    "stream", REFERENCE_SQL, ids=lambda stream: stream.__name__
)


@parametrize_streams
def test_stream_matches_reference_sql(spark, sample_dir, stream):
    assert_matches_sql(stream(spark, sample_dir), sample_dir, REFERENCE_SQL[stream])


@pytest.fixture
def arrive(spark, tmp_path):
    """Provide a helper that appends feed rows, streams all pending input and returns the output."""

    def append_and_run(stream, feed, rows):
        append_rows(tmp_path / "in", feed, rows)
        return stream(spark, str(tmp_path / "in"), str(tmp_path / "out"))

    return append_and_run


def make_timestamp(time: str) -> datetime:
    return datetime.fromisoformat(f"2019-02-05 {time}")


def test_alert_is_retracted_when_non_severe_events_outnumber_severe_events(arrive):
    def run_batch(*ratings: str):
        events = [event(goldsteinscale=rating) for rating in ratings]
        return arrive(countries.stream_conflict_alerts, EVENT_FEED, events).select(
            "n_events"
        )

    assert_same_rows(run_batch("-5", "-9", "-10.0", "-4.9", "1", "1"), [(6,)] * 4)
    assert_same_rows(run_batch("2"), [])
    assert_same_rows(run_batch("-6"), [(8,)] * 4)


def test_late_mention_merges_coverage_waves_across_midnight(arrive):
    def run_batch(*timestamps: str):
        rows = [mention(tbrmved2=timestamp) for timestamp in timestamps]
        return arrive(mentions.stream_coverage_waves, MENTION_FEED, rows).drop(
            "globaleventid"
        )

    assert run_batch("20190204233000", "20190205013000", "20190205023001").count() == 3
    assert_same_rows(
        run_batch("20190205003000"),
        [
            (datetime(2019, 2, 4, 23, 30), make_timestamp("01:30"), 3),
            (make_timestamp("02:30:01"), make_timestamp("02:30:01"), 1),
        ],
    )


def test_very_late_mention_does_not_scan_intervening_partitions(arrive):
    def run_batch(*days: str):
        rows = [mention(tbrmved2=f"{day}120000") for day in days]
        return arrive(mentions.stream_coverage_waves, MENTION_FEED, rows)

    run_batch(*(f"2019020{day}" for day in range(1, 10)))
    scanned_files = set()
    with watching_writes(lambda df: scanned_files.update(df.inputFiles())):
        waves_df = run_batch("00010101", "20090101", "20190209")
    partitions = {Path(file).parent.name for file in scanned_files if "/part=" in file}
    assert partitions == {"part=2019-02-09_2019-02-09"}
    assert sorted(
        row.n_mentions for row in waves_df.select("n_mentions").collect()
    ) == [1] * 10 + [2]


def test_late_mention_updates_breaking_event(arrive):
    def run_batch(time: str, *outlets: str):
        rows = [
            mention("1", make_timestamp(time).isoformat(), newsource=outlet)
            for outlet in outlets
        ]
        return arrive(mentions.stream_breaking_events, MENTION_FEED, rows).drop(
            "globaleventid"
        )

    assert_same_rows(run_batch("10:00", *"abcdefghi", " A "), [])
    assert_same_rows(
        run_batch("12:00:59", "j", "k"),
        [(make_timestamp("10:00"), make_timestamp("12:00:59"), 120, 11)],
    )
    assert_same_rows(
        run_batch("09:45", "K"),
        [(make_timestamp("09:45"), make_timestamp("10:00"), 15, 11)],
    )
