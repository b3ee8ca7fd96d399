"""DuckDB reference query for the country relations report."""

from newsgauge.operators.sql import RATING

COUNTRY_PAIR_RELATIONS = f"""
WITH directed AS (
    SELECT cntrycd AS from_country, actor2countrycode AS to_country, count(*) AS n_events,
           count(*) FILTER ({RATING} < 0) AS n_hostile, avg({RATING}) AS avg_rating
    FROM event_feed WHERE cntrycd <> actor2countrycode GROUP BY 1, 2
)
SELECT d.*, coalesce(r.n_events, 0) AS reverse_events, r.avg_rating AS reverse_avg_rating
FROM directed d
LEFT JOIN directed r ON r.from_country = d.to_country AND r.to_country = d.from_country
"""
