"""DuckDB reference queries that define the expected output of the reports."""

from newsgauge.model import DIMENSIONS
from newsgauge.operators.sql import (
    CALENDAR_COLUMNS,
    COUNTRY,
    IN_CALENDAR,
    JOIN_MEMBERS_BY_KEY,
    MEASURES,
    OUTLET,
    RATING,
    WITH_FACTS,
    parse_date_sql,
    rounded_mean,
)

STABILITY_BY_CONTINENT = f"""{WITH_FACTS}
SELECT continent, {rounded_mean("rating")} AS avg_rating, count(evnt_cnt) AS n_rows
FROM facts WHERE year_month = 201902 GROUP BY continent
"""

STABILITY_COMPARISON = f"""{WITH_FACTS}
SELECT *, (avg_b - avg_a)::DECIMAL(5,2) AS change
FROM (
    SELECT cntrycd, count(*) FILTER (year_month = 201901) AS n_a,
           count(*) FILTER (year_month = 201902) AS n_b,
           {rounded_mean("rating", "year_month = 201901")} AS avg_a,
           {rounded_mean("rating", "year_month = 201902")} AS avg_b
    FROM rated WHERE year_month IN (201901, 201902) GROUP BY cntrycd
)
"""

STABILITY_CHANGE_SIGNIFICANCE = f"""{WITH_FACTS}, events AS (
    SELECT cntrycd, year_month, mean, count(*) AS n, sum(rating::DOUBLE - mean) AS residual
    FROM (SELECT *, avg(rating) OVER (PARTITION BY cntrycd, year_month) AS mean FROM rated)
    GROUP BY cntrycd, year_month, mean, globaleventid
), months AS (
    SELECT cntrycd, year_month, mean, count(*) AS n_events,
           sum(residual ** 2) / sum(n) ** 2 * count(*) / (count(*) - 1) AS variance
    FROM events GROUP BY ALL HAVING count(*) >= 10
)
SELECT cntrycd, a.n_events AS events_a, b.n_events AS events_b, b.mean - a.mean AS change,
       sqrt(a.variance + b.variance) AS standard_error,
       change / nullif(standard_error, 0) AS z_score
FROM months a JOIN months b USING (cntrycd) WHERE a.year_month = 201901 AND b.year_month = 201902
"""

COUNTRY_STABILITY_RANKING = f"""{WITH_FACTS}, ranked AS (
    SELECT *,
           (rank() OVER (PARTITION BY year_month ORDER BY avg_rating DESC))::INT AS stability_rank
    FROM (SELECT year_month, cntrycd, count(*) AS n_rows, {rounded_mean("rating")} AS avg_rating
          FROM rated GROUP BY year_month, cntrycd)
)
SELECT r.*, p.stability_rank - r.stability_rank AS places_gained
FROM ranked r LEFT JOIN ranked p ON p.cntrycd = r.cntrycd AND p.year_month = r.year_month - 1
"""

RATING_DISTRIBUTION = f"""{WITH_FACTS}
SELECT cntrycd, year_month, n_rows, sorted[(n_rows * 5 + 99) // 100] AS p05,
       sorted[(n_rows * 25 + 99) // 100] AS p25, sorted[(n_rows * 50 + 99) // 100] AS p50,
       sorted[(n_rows * 75 + 99) // 100] AS p75, sorted[(n_rows * 95 + 99) // 100] AS p95,
       spread, negative_share
FROM (
    SELECT cntrycd, year_month, count(*) AS n_rows, list(rating ORDER BY rating) AS sorted,
           stddev_pop(rating) AS spread, avg((rating < 0)::INT) AS negative_share
    FROM rated GROUP BY cntrycd, year_month
)
"""

MENTION_WEIGHT_BIAS = f"""{WITH_FACTS}
SELECT *, (avg_by_mention - avg_by_event)::DECIMAL(5,2) AS bias,
       sign(avg_by_mention) * sign(avg_by_event) = -1 AS sign_flips
FROM (
    SELECT cntrycd, year_month, count(*) AS n_rows, count(DISTINCT globaleventid) AS n_events,
           {rounded_mean("rating")} AS avg_by_mention
    FROM rated GROUP BY cntrycd, year_month
) JOIN (
    SELECT cntrycd, year_month, {rounded_mean("rating")} AS avg_by_event
    FROM (SELECT DISTINCT cntrycd, year_month, globaleventid, rating FROM rated)
    GROUP BY cntrycd, year_month
) USING (cntrycd, year_month)
"""

STABILITY_ROLLUP = WITH_FACTS + "\nUNION ALL\n".join(
    f"""
    SELECT year_month, '{level}' AS level, {location_columns}, count(*) AS n_rows,
           count(DISTINCT globaleventid) AS n_events, avg(rating) AS avg_rating
    FROM facts GROUP BY ALL"""
    for level, location_columns in {
        "country": "continent, region, cntrycd",
        "region": "continent, region, NULL",
        "continent": "continent, NULL, NULL",
        "world": "NULL, NULL, NULL",
    }.items()
)

EVENT_CLASS_DRILLDOWN = "\nUNION ALL\n".join(
    f"""
    SELECT {depth} AS depth, {group_columns}{", NULL" * (4 - depth)}, count(*) AS n_rows,
           count(*) / sum(count(*)) OVER ({parent_window}) AS parent_share,
           avg(goldstein_scale) AS avg_rating
    FROM event_fact JOIN evntclass_dim USING (evntcls_key) GROUP BY {group_columns}"""
    for depth, group_columns, parent_window in (
        (
            4,
            "envtclscd, evntypcd, evntsubtypcd, evntcd",
            "PARTITION BY envtclscd, evntypcd, evntsubtypcd",
        ),
        (3, "envtclscd, evntypcd, evntsubtypcd", "PARTITION BY envtclscd, evntypcd"),
        (2, "envtclscd, evntypcd", "PARTITION BY envtclscd"),
        (1, "envtclscd", ""),
    )
)

ACTOR_RELIGION_CUBE = f"""{WITH_FACTS}
SELECT grouping(continent, acttypdesc, relcat)::INT AS omitted, continent, acttypdesc, relcat,
       count(*) AS n_rows, count(DISTINCT globaleventid) AS n_events,
       count(*) FILTER (rating < 0) AS n_negative, avg(rating) AS avg_rating
FROM placed JOIN actorclass_dim USING (actor_key) JOIN evntcat_dim USING (evntcat_key)
GROUP BY CUBE (continent, acttypdesc, relcat) HAVING count(*) > 0
"""

EVENT_TYPES_BY_COUNTRY = f"""{WITH_FACTS}
SELECT cntry, envtclsdesc, evnttypdesc, sum(evnt_cnt)::BIGINT AS n,
       (row_number() OVER (ORDER BY cntry, envtclsdesc, evnttypdesc))::INT AS ordinal
FROM placed JOIN evntclass_dim USING (evntcls_key) WHERE continent = 'Europe'
GROUP BY cntry, envtclsdesc, evnttypdesc ORDER BY ordinal
"""

EVENTS_OVER_PERIOD = f"""{WITH_FACTS}
SELECT event_date, continent, region, envtclsdesc, sum(coalesce(evnt_cnt, 0))::BIGINT AS n_mentions,
       count(DISTINCT globaleventid) AS n_events
FROM facts JOIN evntclass_dim USING (evntcls_key) WHERE event_date <= '2019-02-28' GROUP BY ALL
"""

TOP_EVENTS_BY_COUNTRY = f"""{WITH_FACTS}
SELECT cntrycd, year_month,
       (row_number() OVER (peers ORDER BY count(*) DESC, globaleventid))::INT AS place,
       globaleventid, count(*) AS n_rows, count(*) / sum(count(*)) OVER peers AS coverage_share,
       avg(rating) AS avg_rating
FROM facts GROUP BY cntrycd, year_month, globaleventid
WINDOW peers AS (PARTITION BY cntrycd, year_month) QUALIFY place <= 5
"""

TOP_ACTORS_BY_REGION = f"""{WITH_FACTS}, actors AS (
    SELECT continent, region,
           translate(trim(actorname, ' '),
                     'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')
               AS actor,
           count(DISTINCT globaleventid) AS n_events, min(rating) AS worst_rating
    FROM placed WHERE rating < 0 GROUP BY ALL
)
SELECT continent, region,
       (row_number() OVER (PARTITION BY continent, region ORDER BY n_events DESC, actor))::INT
           AS place,
       actor, n_events, worst_rating
FROM actors WHERE actor <> '' AND actor <> 'UNKWN' QUALIFY place <= 10
"""

EVENT_MIX_SHIFT = f"""{WITH_FACTS}, types AS (
    SELECT cntrycd, evntypcd, count(*) FILTER (year_month = 201901) AS a,
           count(*) FILTER (year_month = 201902) AS b
    FROM facts JOIN evntclass_dim USING (evntcls_key)
    WHERE evntypcd IS NOT NULL AND year_month <= 201902 GROUP BY ALL
), totals AS (
    SELECT cntrycd, sum(a)::BIGINT AS n_a, sum(b)::BIGINT AS n_b FROM types GROUP BY cntrycd
)
SELECT cntrycd, n_a, n_b, sum(abs(b / n_b - a / n_a)) / 2 AS shift,
       first(evntypcd ORDER BY b * n_a - a * n_b DESC, evntypcd) AS rising_type,
       max(b / n_b - a / n_a) AS rise
FROM types JOIN totals USING (cntrycd) WHERE n_a > 0 AND n_b > 0 GROUP BY cntrycd, n_a, n_b
"""

ROLLING_COUNTRY_STABILITY = f"""{WITH_FACTS}, every_day AS (
    SELECT unnest(generate_series(min(event_date), max(event_date), INTERVAL 1 DAY))::DATE AS d
    FROM rated
), counted AS (
    SELECT cntrycd, d AS event_date,
           sum(if(days.event_date = d, n, 0))::BIGINT AS n_rows,
           sum(if(d - days.event_date BETWEEN 0 AND 6, n, 0))::BIGINT AS n_7,
           sum(if(d - days.event_date BETWEEN 0 AND 27, n, 0))::BIGINT AS n_28,
           sum(total) FILTER (days.event_date = d) AS t_1,
           sum(total) FILTER (d - days.event_date BETWEEN 0 AND 6) AS t_7,
           sum(total) FILTER (d - days.event_date BETWEEN 0 AND 27) AS t_28
    FROM days, every_day GROUP BY cntrycd, d
)
SELECT cntrycd, event_date, n_rows, n_7, n_28, t_1 / n_rows AS avg_rating, t_7 / n_7 AS avg_7,
       t_28 / n_28 AS avg_28
FROM counted
"""

WEEKLY_REGION_TREND = f"""{WITH_FACTS}, weeks AS (
    SELECT continent, region, date_trunc('week', event_date)::DATE AS week_start,
           week(event_date)::INT AS calendarweek, count(*) AS n_rows,
           count(DISTINCT globaleventid) AS n_events, {rounded_mean("rating")} AS avg_rating
    FROM rated GROUP BY 1, 2, 3, 4
)
SELECT w.*, (w.avg_rating - p.avg_rating)::DECIMAL(5,2) AS rating_change,
       w.n_rows / p.n_rows AS volume_ratio
FROM weeks w LEFT JOIN weeks p ON p.continent IS NOT DISTINCT FROM w.continent
 AND p.region IS NOT DISTINCT FROM w.region AND p.week_start = w.week_start - 7
"""

STABILITY_SHOCKS = f"""{WITH_FACTS}
SELECT d.cntrycd, d.event_date, d.mean AS avg_rating, count(*)::INT AS n_history,
       avg(h.mean) AS baseline, stddev_samp(h.mean) AS spread,
       (d.mean - avg(h.mean)) / nullif(stddev_samp(h.mean), 0) AS z_score
FROM days d JOIN days h ON h.cntrycd = d.cntrycd AND d.event_date - h.event_date BETWEEN 1 AND 28
GROUP BY d.cntrycd, d.event_date, d.mean
HAVING n_history >= 7 AND spread > 0.01 AND z_score < -2.5
"""

UNREST_SPELLS = f"""{WITH_FACTS}, negative AS (
    SELECT * FROM days WHERE total < 0
), starts AS (
    SELECT cntrycd, event_date AS first_date FROM negative
    EXCEPT SELECT cntrycd, event_date + 1 FROM negative
)
SELECT d.cntrycd, first_date, max(event_date) AS last_date, count(*)::INT AS n_days,
       sum(n)::BIGINT AS n_rows, sum(total)::DOUBLE / sum(n) AS avg_rating,
       first(event_date ORDER BY mean, event_date) AS worst_date
FROM negative d ASOF JOIN starts s ON s.cntrycd = d.cntrycd AND d.event_date >= s.first_date
GROUP BY d.cntrycd, first_date HAVING count(*) >= 3
"""

COUNTRY_STABILITY_TREND = f"""{WITH_FACTS}
SELECT cntrycd, count(*)::INT AS n_days, regr_slope(mean, x) AS slope, max(event_date) AS last_date,
       regr_intercept(mean, x) + regr_slope(mean, x) * max(x) AS last_fitted
FROM (SELECT *, event_date - DATE '2019-01-01' AS x FROM days) GROUP BY cntrycd HAVING count(*) >= 3
"""

COUNTRY_STABILITY_CORRELATION = f"""{WITH_FACTS}
SELECT a.cntrycd AS country_a, b.cntrycd AS country_b, count(*)::INT AS n_days,
       if(count(DISTINCT a.mean) > 1 AND count(DISTINCT b.mean) > 1, corr(a.mean, b.mean), NULL)
           AS correlation
FROM days a JOIN days b ON a.event_date = b.event_date AND a.cntrycd < b.cntrycd
GROUP BY 1, 2 HAVING count(*) >= 7
"""

STABILITY_TURNING_POINT = f"""{WITH_FACTS}, splits AS (
    SELECT s.cntrycd, s.event_date AS turning_date,
           (count(*) FILTER (d.event_date < s.event_date))::INT AS days_before,
           (count(*) FILTER (d.event_date >= s.event_date))::INT AS days_after,
           avg(d.mean) FILTER (d.event_date < s.event_date) AS avg_before,
           avg(d.mean) FILTER (d.event_date >= s.event_date) AS avg_after,
           days_before * var_pop(d.mean) FILTER (d.event_date < s.event_date)
           + days_after * var_pop(d.mean) FILTER (d.event_date >= s.event_date) AS squared_error
    FROM days s JOIN days d USING (cntrycd) GROUP BY s.cntrycd, s.event_date
    HAVING days_before >= 5 AND days_after >= 5
), best AS (
    SELECT * EXCLUDE (squared_error) FROM splits
    QUALIFY squared_error <= min(squared_error) OVER (PARTITION BY cntrycd) + 1e-9
)
SELECT * FROM best QUALIFY turning_date = min(turning_date) OVER (PARTITION BY cntrycd)
"""

_WITH_REPORTS = f"""
WITH covered AS (
    SELECT DISTINCT globaleventid, {OUTLET} AS outlet FROM mention_feed
    WHERE globaleventid IS NOT NULL AND outlet IS NOT NULL
), reports AS MATERIALIZED (
    SELECT DISTINCT globaleventid, {COUNTRY} AS country, {RATING} AS rating, outlet
    FROM event_feed JOIN covered USING (globaleventid) WHERE country IS NOT NULL
)"""

OUTLET_COVERAGE_PROFILE = f"""{_WITH_REPORTS}
SELECT outlet, count(*) AS n_events, count(DISTINCT country) AS n_countries,
       avg(rating) AS avg_rating, first(country ORDER BY n DESC, country) AS top_country,
       max(n) / count(*) AS top_share
FROM (SELECT *, count(*) OVER (PARTITION BY outlet, country) AS n FROM reports) GROUP BY outlet
"""

OUTLET_CONCENTRATION = f"""{_WITH_REPORTS}, sizes AS (
    SELECT country, outlet, count(DISTINCT globaleventid) AS n FROM reports GROUP BY ALL
), ranked AS (
    SELECT *, sum(n) OVER (PARTITION BY country) AS total, row_number() OVER by_size AS place,
           sum(n) OVER by_size AS so_far
    FROM sizes WINDOW by_size AS (PARTITION BY country ORDER BY n DESC, outlet)
)
SELECT country AS cntrycd, sum(n)::BIGINT AS n_reports, count(*) AS n_outlets,
       sum((n / total) ** 2) AS concentration,
       min(place) FILTER (2 * so_far >= total) AS outlets_for_half,
       arg_min(outlet, place) AS top_outlet
FROM ranked GROUP BY country
"""

OUTLET_OVERLAP_PAIRS = f"""{_WITH_REPORTS}, sized AS (
    SELECT *, count(*) OVER (PARTITION BY outlet) AS n FROM covered
)
SELECT a.outlet AS outlet_a, b.outlet AS outlet_b, a.n AS n_a, b.n AS n_b, count(*) AS n_shared,
       count(*) / (a.n + b.n - count(*)) AS overlap
FROM sized a JOIN sized b ON a.globaleventid = b.globaleventid AND a.outlet < b.outlet
GROUP BY a.outlet, b.outlet, a.n, b.n
HAVING count(*) >= 3 AND 10 * count(*) >= a.n + b.n - count(*)
"""

_ALTERNATIONS = "".join(f""", level_{step} AS (
    SELECT country, avg(rating::DOUBLE - slant) AS level
    FROM reports JOIN slant_{step - 1} USING (outlet) WHERE rating IS NOT NULL GROUP BY country
), slant_{step} AS (
    SELECT outlet, sum(rating::DOUBLE - level) / (count(*) + 10) AS slant
    FROM reports JOIN level_{step} USING (country) WHERE rating IS NOT NULL GROUP BY outlet
)""" for step in range(1, 11))

OUTLET_ADJUSTED_STABILITY = f"""{_WITH_REPORTS}, slant_0 AS (
    SELECT DISTINCT outlet, 0::DOUBLE AS slant FROM reports
){_ALTERNATIONS}
SELECT country AS cntrycd, count(rating) AS n_reports, avg(rating) AS avg_rating,
       level AS adjusted_rating
FROM reports JOIN level_10 USING (country) GROUP BY country, level
"""

TABLE_SIZES = "\nUNION ALL\n".join(
    f"SELECT '{table}' AS table_name, count(*) AS n_rows FROM {table}"
    for table in ("event_feed", "mention_feed", "landed_lines", "event_fact")
)

UNATTRIBUTED_CONFLICT_EVENTS = """
SELECT * FROM event_feed WHERE quadclass = '4' AND isrootevent = '1' AND cntrycd IS NULL
"""

FLAT_FACTS = f"""
SELECT globaleventid, date_key, {MEASURES}, {", ".join(c for d in DIMENSIONS for c in d.columns)},
       dayname(date) AS dayofweekname, week(date)::INT AS calendarweek,
       month(date)::INT AS calendarmonth, year(date)::INT AS calendaryear
FROM (SELECT *, {parse_date_sql("date_key::VARCHAR")} AS date FROM event_fact) {JOIN_MEMBERS_BY_KEY}
WHERE date {IN_CALENDAR}
"""

RATINGS_BY_ACTOR_CLASS = """
SELECT acttypdesc, actdesc, avg(goldstein_scale) AS avg_rating, count(goldstein_scale) AS n_rated
FROM event_fact JOIN actorclass_dim USING (actor_key) GROUP BY ALL
"""

MENTIONS_BY_RELIGION_AND_CLASS = """
SELECT relcat, envtclsdesc, sum(evnt_cnt)::BIGINT AS n
FROM event_fact JOIN evntcat_dim USING (evntcat_key) JOIN evntclass_dim USING (evntcls_key)
GROUP BY ALL
"""

MENTIONS_BY_PLACE = """
SELECT continent, region, cntry, sum(evnt_cnt)::BIGINT AS n
FROM event_fact JOIN evntloc_dim USING (evntloc_key) GROUP BY ALL ORDER BY ALL NULLS LAST
"""

DAILY_WORLD_RATING = f"""
SELECT date_key, {rounded_mean("goldstein_scale")} AS avg_rating FROM event_fact GROUP BY date_key
"""

FACT_CALENDAR = f"""
SELECT {CALENDAR_COLUMNS}
FROM (
    SELECT unnest(generate_series(min(d), max(d), INTERVAL 1 DAY))::DATE AS date
    FROM (SELECT {parse_date_sql("date_key::VARCHAR")} AS d FROM event_fact)
)
"""

_DATED_EVENTS = f"""
(SELECT *, {parse_date_sql("day")} AS event_date FROM event_feed) WHERE event_date IS NOT NULL
"""

EVENTS_BY_DATE_KEY = f"""
SELECT try_cast(day AS INT) AS date_key, count(*) AS n_events FROM {_DATED_EVENTS} GROUP BY ALL
"""

EVENTS_BY_WEEKDAY = f"""
SELECT dayname(event_date) AS dayofweekname, monthname(event_date) AS calendarmonthname,
       count(*) AS n_events
FROM {_DATED_EVENTS} GROUP BY ALL
"""

EVENTS_BY_CALENDAR_DAY = f"""
SELECT event_date, count(*) AS n_events, dayofweek(event_date)::INT AS dayofweek,
       dayofmonth(event_date)::INT AS dayofmonth, dayofyear(event_date)::INT AS dayofyear,
       week(event_date)::INT AS calendarweek, month(event_date)::INT AS calendarmonth,
       year(event_date)::INT AS calendaryear
FROM {_DATED_EVENTS} GROUP BY event_date
"""

EVENT_DELIVERY_LAGS = f"""
SELECT event_date, (file_ts::DATE - event_date)::INT AS lag_days, file_ts::DATE + 1 AS load_date,
       count(*) AS n_events
FROM {_DATED_EVENTS} GROUP BY ALL
"""
