"""Test that estimates match the exact results within their stated error bounds."""

from bisect import bisect_left, bisect_right

import pytest

from newsgauge.operators.sql import WITH_FACTS, parse_timestamp_sql
from newsgauge.reports import estimates
from newsgauge.sources.tables import read_table
from tests.compare import query


@pytest.fixture(params=["large_dir", "odd_dir"])
def folder(request) -> str:
    """Return each test dataset, including a large one since sketches are exact on small inputs."""
    return request.getfixturevalue(request.param)


def pair_with_exact_rows(
    result_df, folder: str, sql: str, n_key_columns: int
) -> list[tuple]:
    """Pair each result row with the non-key values of the exact row that has the same key."""
    exact_by_key = {
        row[:n_key_columns]: row[n_key_columns:] for row in query(folder, sql)
    }
    rows = result_df.collect()
    assert sorted(row[:n_key_columns] for row in rows) == sorted(exact_by_key)
    return [(row, exact_by_key[row[:n_key_columns]]) for row in rows]


def approx_count(count: int):
    return pytest.approx(count, rel=0.05, abs=3 if count else 0)


def test_country_reach(spark, folder):
    sql = f"""{WITH_FACTS}
        SELECT cntrycd, year_month, count(*), count(DISTINCT globaleventid),
               count(DISTINCT nullif(evntname, 'UNKWN'))
        FROM facts GROUP BY ALL"""
    result_df = estimates.approx_country_reach(spark, folder)
    for row, (n_rows, n_events, n_articles) in pair_with_exact_rows(
        result_df, folder, sql, 2
    ):
        assert row[2:] == (n_rows, approx_count(n_events), approx_count(n_articles))


def test_stored_sketches_support_any_rolling_window(spark, folder, tmp_path):
    weekly_df = estimates.approx_rolling_reach(spark, folder, store_dir=str(tmp_path))
    sketches_df = read_table(spark, str(tmp_path), estimates.DAILY_REACH)
    assert (
        sketches_df.selectExpr("max(length(events) + length(articles))").first()[0]
        < 40_000
    )

    for n_days, result_df in {
        7: weekly_df,
        2: estimates.trailing_reach(sketches_df, 2),
    }.items():
        sql = f"""
            SELECT d::DATE, count(file_ts), count(DISTINCT globaleventid), count(DISTINCT evntname)
            FROM (SELECT unnest(generate_series(min(file_ts)::DATE, max(file_ts)::DATE,
                                                INTERVAL 1 DAY)) AS d FROM mention_feed)
            LEFT JOIN mention_feed ON file_ts::DATE BETWEEN d::DATE - {n_days - 1} AND d::DATE
            GROUP BY d"""
        for row, (n_mentions, n_events, n_articles) in pair_with_exact_rows(
            result_df, folder, sql, 1
        ):
            assert row[1:] == (
                n_mentions,
                approx_count(n_events),
                approx_count(n_articles),
            )


def test_mention_delays(spark, folder):
    sql = f"""
        SELECT file_ts::DATE, list(delay ORDER BY delay)
        FROM (SELECT *, epoch(file_ts) - epoch({parse_timestamp_sql("tbrmved1")}) AS seconds_late,
                     floor(seconds_late / 60)::BIGINT AS delay
              FROM mention_feed)
        WHERE delay IS NOT NULL GROUP BY ALL"""
    for row, (delays,) in pair_with_exact_rows(
        estimates.approx_mention_delays(spark, folder), folder, sql, 1
    ):
        assert (row.n_mentions, row.max_delay) == (len(delays), delays[-1])
        assert row.p50 <= row.p90 <= row.p99
        for quantile, estimate in {0.5: row.p50, 0.9: row.p90, 0.99: row.p99}.items():
            assert estimate in delays
            assert bisect_left(delays, estimate) <= (quantile + 0.005) * len(delays) + 1
            assert (
                bisect_right(delays, estimate) >= (quantile - 0.005) * len(delays) - 1
            )


def test_heavy_hitters(spark, folder):
    rows = estimates.approx_heavy_hitters(spark, folder).collect()
    for column in ("globaleventid", "newsource"):
        sql = f"SELECT {column}, count({column}) FROM mention_feed GROUP BY 1"
        counts = dict(query(folder, sql))
        total = sum(counts.values())
        heavy_hitters = {row.item: row for row in rows if row.column_name == column}
        assert {
            item for item, count in counts.items() if count >= 0.001 * total
        } <= set(heavy_hitters)
        for item, row in heavy_hitters.items():
            assert row.n_total == total and counts[item] >= 0.0005 * total
            assert abs(row.approx_count - counts[item]) <= 0.0005 * total


def test_sampled_stability(spark, folder, tmp_path):
    sql = f"""{WITH_FACTS}
        SELECT cntrycd, count(*), avg(rating), stddev_pop(rating) FROM rated GROUP BY 1"""
    result_df = estimates.sampled_country_stability(
        spark, folder, store_dir=str(tmp_path)
    )
    row_pairs = pair_with_exact_rows(result_df, folder, sql, 1)
    for row, (n_rows, mean, stddev) in row_pairs:
        assert (row.n_rows, row.n_sampled) == (n_rows, min(n_rows, 400))
        assert abs(row.sample_avg - mean) <= (stddev / 4 if n_rows > 400 else 0) + 1e-9
    sample_df = read_table(spark, str(tmp_path), estimates.FACT_SAMPLE)
    assert sample_df.count() == sum(row.n_sampled for row, _ in row_pairs)
