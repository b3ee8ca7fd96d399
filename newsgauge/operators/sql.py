"""Load rules as plain DuckDB SQL fragments, shared by each package's ``sql`` module.

Those modules are reference implementations of the jobs, written for clarity rather than scale.
Tests run both on the same tables and compare the results. The Spark jobs do not use them.
"""

from __future__ import annotations

from newsgauge.model import DIMENSIONS, WIDE_ROWS, Dimension


def parse_date_sql(expr: str) -> str:
    is_well_formed = f"regexp_full_match({expr}, '[0-9]{{8}}') AND {expr} >= '0001'"
    return f"CASE WHEN {is_well_formed} THEN try_strptime({expr}, '%Y%m%d')::DATE END"


def parse_timestamp_sql(expr: str) -> str:
    is_well_formed = f"regexp_full_match({expr}, '[0-9]{{14}}') AND {expr} >= '0001'"
    return f"CASE WHEN {is_well_formed} THEN try_strptime({expr}, '%Y%m%d%H%M%S') END"


def rounded_mean(value: str, condition: str = "true") -> str:
    """Build integer-arithmetic SQL for a mean rounded to two decimals, half away from zero."""
    tenths = f"sum(({value} * 10)::BIGINT) FILTER ({condition})"
    n = f"nullif(count({value}) FILTER ({condition}), 0)"
    hundredths = f"sign({tenths}) * ((abs({tenths}) * 20 + {n}) // (2 * {n}))"
    return f"(({hundredths})::INT * 0.01)::DECIMAL(5,2)"


def labels(dimension: Dimension) -> str:
    return " || '|' || ".join(f"coalesce({label}, '')" for label in dimension.labels)


def for_each_dimension(build_query) -> str:
    return "\nUNION ALL\n".join(
        f"({build_query(dimension)})" for dimension in DIMENSIONS
    )


RATING = """CASE WHEN regexp_full_match(goldsteinscale, '-?[0-9]{1,2}([.][0-9])?')
    THEN try_cast(goldsteinscale AS DECIMAL(3,1)) END"""
COUNTRY = "coalesce(cntrycd, actor2countrycode)"
OUTLET = """nullif(translate(trim(newsource, ' '),
    'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '')"""
IS_VALID = f"""(regexp_full_match(globaleventid, '[0-9]{{1,18}}')
    AND regexp_full_match(nummentions, '[0-9]{{1,9}}')
    AND {parse_date_sql("day")} IS NOT NULL AND {RATING} IS NOT NULL)"""
IN_CALENDAR = "BETWEEN DATE '2019-01-01' AND DATE '2019-06-03'"
WIDE_COLUMNS = ", ".join(WIDE_ROWS.columns)
MEASURES = "evntname, actorname, goldstein_scale, num_mentions, evnt_cnt"

CALENDAR_COLUMNS = """
    strftime(date, '%Y%m%d')::INT AS datekey, date, dayname(date) AS dayofweekname,
    dayofweek(date)::INT AS dayofweek, day(date)::INT AS dayofmonth,
    dayofyear(date)::INT AS dayofyear, week(date)::INT AS calendarweek,
    monthname(date) AS calendarmonthname, month(date)::INT AS calendarmonth,
    year(date)::INT AS calendaryear, NULL::VARCHAR AS lastdayinmonth"""

# CTEs that transform the feeds into wide rows: fallen_back, located, pairs, filled, wide.
WITH_WIDE = f"""
WITH fallen_back AS (
    SELECT * REPLACE (
        {COUNTRY} AS cntrycd, coalesce(actorname, actor2name) AS actorname,
        coalesce(actcd, actor2type1code) AS actcd, coalesce(relcd, actor2religion1code) AS relcd)
    FROM event_feed
), located AS (
    SELECT * FROM fallen_back WHERE cntrycd IS NOT NULL
), pairs AS (
    SELECT e.globaleventid, e.file_ts::DATE AS batch_date, evntname, newsource, day, month, year,
           evntcd, actcd, actorname, cntrycd, relcd, goldsteinscale, nummentions
    FROM located e JOIN mention_feed m
      ON e.globaleventid = m.globaleventid AND e.file_ts::DATE = m.file_ts::DATE
), filled AS (
    SELECT globaleventid, batch_date,
           coalesce(COLUMNS(* EXCLUDE (globaleventid, batch_date)), 'UNKWN')
    FROM (SELECT * REPLACE (substr(month, 5, 2) AS month) FROM pairs)
), wide AS (
    SELECT {WIDE_COLUMNS}, batch_date
    FROM filled JOIN event_codes USING (evntcd) JOIN actor_codes USING (actcd)
    JOIN country_codes USING (cntrycd) JOIN religion_codes USING (relcd)
)"""

_LINE = r"\t".join([r'("(?:[^"]|"")*"|[^"\t][^\t]*|)'] * len(WIDE_ROWS.columns))
_UNQUOTED = ", ".join(
    f"""nullif(if(f.{name} LIKE '"%', replace(f.{name}[2:-2], '""', '"'), f.{name}), '')
        AS {name}""" for name in WIDE_ROWS.columns
)

# CTEs that parse the landed staging lines into typed facts: well_formed, staged, typed.
WITH_STAGED = f"""
WITH well_formed AS MATERIALIZED (
    SELECT line_id, path, {_UNQUOTED}
    FROM (
        SELECT line_id, path, regexp_extract(line, '^{_LINE}$', {WIDE_ROWS.columns}) AS f
        FROM landed_lines WHERE path LIKE 'staging/%' AND regexp_full_match(line, '{_LINE}')
    )
), staged AS (
    SELECT * FROM well_formed WHERE relcd || cntrycd || actcd || evntcd IS NOT NULL AND {IS_VALID}
), typed AS (
    SELECT try_cast(globaleventid AS BIGINT) AS globaleventid, {parse_date_sql("day")} AS event_date,
           try_cast(day AS INT) AS date_key, actcd, evntcd, cntrycd, relcd, evntname, actorname,
           {RATING} AS goldstein_scale, try_cast(nummentions AS INT) AS num_mentions,
           1 AS evnt_cnt, path
    FROM staged
)"""

JOIN_MEMBERS_BY_CODE = " ".join(
    f"JOIN {d.stored.name} USING ({d.code})" for d in DIMENSIONS
)
JOIN_MEMBERS_BY_KEY = " ".join(
    f"JOIN {d.stored.name} USING ({d.key})" for d in DIMENSIONS
)
# Each unmatched code gets exactly one new member, so its rows are neither dropped nor duplicated.
JOIN_EXTENDED_MEMBERS = JOIN_MEMBERS_BY_CODE.replace("JOIN", "LEFT JOIN")

# Reporting CTEs over the stored facts: placed, facts (in the calendar), rated, days (per country).
WITH_FACTS = f"""
WITH placed AS (
    SELECT *, goldstein_scale AS rating, {parse_date_sql("date_key::VARCHAR")} AS event_date,
           date_key // 100 AS year_month
    FROM event_fact JOIN evntloc_dim USING (evntloc_key)
), facts AS (
    SELECT * FROM placed WHERE event_date {IN_CALENDAR}
), rated AS (
    SELECT * FROM facts WHERE rating IS NOT NULL
), days AS (
    SELECT cntrycd, event_date, count(*) AS n, sum(rating) AS total,
           (sum(rating) * 10)::DOUBLE / (count(*) * 10) AS mean
    FROM rated GROUP BY ALL
)"""
