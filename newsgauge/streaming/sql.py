"""DuckDB reference queries for the expected streaming output once all rows have arrived."""

from newsgauge.operators.sql import (
    COUNTRY,
    OUTLET,
    RATING,
    WITH_WIDE,
    parse_timestamp_sql,
)

STREAMED_WIDE_ROWS = f"{WITH_WIDE} SELECT * FROM wide"

_COUNTRY_RATINGS = f"""
(SELECT {COUNTRY} AS country, {RATING} AS rating, file_ts FROM event_feed WHERE country IS NOT NULL)
"""

HOURLY_STABILITY = f"""
SELECT country AS cntrycd, date_trunc('hour', file_ts) AS hour_start, count(*) AS n_events,
       count(rating) AS n_rated, avg(rating) AS avg_rating, min(rating) AS worst_rating
FROM {_COUNTRY_RATINGS} GROUP BY ALL
"""

CONFLICT_ALERTS = f"""
SELECT country AS cntrycd, time_bucket(INTERVAL 6 HOUR, file_ts) - to_hours(back) AS period_start,
       count(rating) AS n_events, count(*) FILTER (rating <= -5) AS n_severe
FROM {_COUNTRY_RATINGS}, range(0, 24, 6) steps(back)
GROUP BY 1, 2 HAVING n_severe >= 3 AND n_severe >= n_events / 2
"""

DISTINCT_MENTIONS = """
SELECT DISTINCT * EXCLUDE (file_ts) FROM mention_feed WHERE globaleventid IS NOT NULL
"""

COVERAGE_WAVES = f"""
WITH timed AS (
    SELECT globaleventid, coalesce({parse_timestamp_sql("tbrmved2")}, file_ts) AS seen
    FROM mention_feed WHERE globaleventid IS NOT NULL
), marked AS (
    SELECT *, seen > lag(seen) OVER (PARTITION BY globaleventid ORDER BY seen) + INTERVAL 60 MINUTE
        AS after_gap
    FROM timed
)
SELECT globaleventid, min(seen) AS first_time, max(seen) AS last_time, count(*) AS n_mentions
FROM (SELECT *, count(*) FILTER (after_gap) OVER (PARTITION BY globaleventid ORDER BY seen) AS wave
      FROM marked)
GROUP BY globaleventid, wave
"""

BREAKING_EVENTS = f"""
WITH sightings AS (
    SELECT globaleventid, {OUTLET} AS outlet, min(file_ts) AS seen FROM mention_feed
    WHERE globaleventid IS NOT NULL AND outlet IS NOT NULL GROUP BY ALL
)
SELECT globaleventid, stamps[1] AS first_ts, stamps[10] AS breaking_ts,
       (epoch_us(stamps[10]) - epoch_us(stamps[1])) // 60000000 AS minutes_to_break,
       len(stamps) AS n_outlets
FROM (SELECT globaleventid, list(seen ORDER BY seen) AS stamps FROM sightings GROUP BY ALL)
WHERE len(stamps) >= 10
"""
