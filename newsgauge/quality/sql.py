"""DuckDB reference queries for the data quality checks and audits."""

from newsgauge.model import CODES, EVENT_FIELDS, MENTION_FIELDS
from newsgauge.operators.sql import (
    IN_CALENDAR,
    IS_VALID,
    RATING,
    WITH_STAGED,
    WITH_WIDE,
    for_each_dimension,
    parse_date_sql,
)


def _gate_checks_sql(
    gate_number: int, table_name: str, relation: str, *columns: str
) -> str:
    select_prefix = f"SELECT {gate_number} AS gate, '{table_name}' AS table_name"
    checks = [
        f"{select_prefix}, 'rows' AS check_name, count(*) AS actual, count(*) > 0 AS passed FROM {relation}",
        *(
            f"{select_prefix}, '{c}', count(*), count(*) = 0 FROM {relation} WHERE {c} IS NULL"
            for c in columns
        ),
    ]
    return " UNION ALL ".join(checks)


def _staging_gates(relation: str) -> str:
    dimension_sql = for_each_dimension(
        lambda d: _gate_checks_sql(
            2,
            d.staged.name,
            f"(SELECT DISTINCT {', '.join(d.columns)} FROM {relation})",
            d.code,
        )
    )
    wide_sql = _gate_checks_sql(1, "wide_rows", relation, *CODES)
    fact_sql = _gate_checks_sql(2, "staged_fact", relation, "globaleventid")
    return f"{wide_sql} UNION ALL {fact_sql} UNION ALL {dimension_sql}"


STAGING_GATES = f"""{WITH_STAGED}
SELECT *, bool_and(passed) OVER (PARTITION BY gate) AS gate_passed
FROM ({_staging_gates("well_formed")})
"""

_MERGED_DIMENSIONS_GATE = for_each_dimension(
    lambda d: _gate_checks_sql(
        3,
        d.stored.name,
        f"""(SELECT {d.code} FROM {d.stored.name} UNION ALL
             (SELECT {d.code} FROM staged EXCEPT SELECT {d.code} FROM {d.stored.name}))""",
        d.code,
    )
)


def _load_checks(relation: str) -> str:
    date_dim_sql = _gate_checks_sql(
        3, "date_dim", "range(154) days(datekey)", "datekey"
    )
    gates_sql = f"{_staging_gates(relation)} UNION ALL {_MERGED_DIMENSIONS_GATE} UNION ALL {date_dim_sql}"
    return f"{WITH_STAGED} SELECT * FROM ({gates_sql})"


LOAD_KEY_CHECKS = f"{_load_checks('well_formed')} WHERE check_name <> 'rows'"

LOAD_ROW_CHECKS = f"{_load_checks('staged')} WHERE check_name = 'rows'"

LOAD_GATE_VERDICTS = f"""
WITH checks AS ({_load_checks("staged")})
SELECT gate, count(*) AS n_checks, count(*) FILTER (NOT passed) AS n_failed,
       bool_and(passed) AS passed,
       EXISTS (SELECT 1 FROM checks e WHERE e.gate < c.gate AND NOT e.passed) AS blocked
FROM checks c GROUP BY gate
"""

_MEMBER_CHECKS = for_each_dimension(lambda d: f"""
    SELECT '{d.stored.name}', 'rows', count(*) FROM {d.stored.name}
    UNION ALL SELECT '{d.stored.name}', 'null_code', count(*) - count({d.code}) FROM {d.stored.name}
    UNION ALL SELECT '{d.stored.name}', 'repeated_code', count({d.code})
        FROM (SELECT {d.code} FROM {d.stored.name} GROUP BY 1 HAVING count(*) > 1)
    UNION ALL SELECT 'event_fact', 'dangling_{d.key}', count(*)
        FROM event_fact ANTI JOIN {d.stored.name} USING ({d.key})""")
_MEASURE_CHECKS = " UNION ALL ".join(
    f"SELECT 'event_fact', 'null_{column}', count(*) - count({column}) FROM event_fact"
    for column in ("globaleventid", "goldstein_scale", "num_mentions", "evnt_cnt")
)

STAR_CHECKS = f"""
SELECT *, if(check_name = 'rows', actual >= 1, actual = 0) AS passed
FROM (
    SELECT 'event_fact' AS table_name, 'rows' AS check_name, count(*) AS actual FROM event_fact
    UNION ALL SELECT 'event_fact', 'dangling_date_key', count(*) FROM event_fact
        WHERE ({parse_date_sql("date_key::VARCHAR")} {IN_CALENDAR}) IS NOT TRUE
    UNION ALL {_MEASURE_CHECKS}
    UNION ALL {_MEMBER_CHECKS}
)
"""

FEED_EXPECTATION_OUTCOMES = f"""
WITH of_events AS (
    SELECT count(*) FILTER (globaleventid IS NULL) AS event_id_null,
           count(globaleventid) - count(DISTINCT globaleventid) AS event_id_repeated,
           count(*) FILTER (rating IS NULL) AS rating_unreadable,
           count(*) FILTER (rating < -10 OR rating > 10) AS rating_out_of_range,
           count(*) FILTER (month <> day[1:6]) AS month_mismatch,
           count(*) FILTER (quadclass IS NULL OR quadclass NOT IN ('1', '2', '3', '4'))
               AS quadclass_invalid,
           count(*) FILTER (isrootevent <> '0' AND isrootevent <> '1') AS isrootevent_invalid
    FROM (SELECT *, {RATING} AS rating FROM event_feed)
), of_mentions AS (
    SELECT count(*) FILTER (globaleventid IS NULL) AS mention_id_null,
           count(*) FILTER (tbrmved3 IS NULL) AS mention_type_null,
           count(globaleventid) FILTER (known IS NULL) AS mention_orphan
    FROM mention_feed
    LEFT JOIN (SELECT DISTINCT globaleventid, true AS known FROM event_feed) USING (globaleventid)
)
SELECT check_name, actual, 0::BIGINT AS expected, actual = 0 AS passed
FROM (UNPIVOT (FROM of_events, of_mentions) ON COLUMNS(*) INTO NAME check_name VALUE actual)
"""

FACT_EXPECTATION_OUTCOMES = """
SELECT *, actual IS NOT DISTINCT FROM expected AS passed
FROM (
    SELECT 'rating_out_of_range' AS check_name, count(*) AS actual, 0::BIGINT AS expected
        FROM event_fact WHERE goldstein_scale NOT BETWEEN -10 AND 10
    UNION ALL SELECT 'mention_count_negative', count(*), 0 FROM event_fact WHERE num_mentions < 0
    UNION ALL SELECT 'largest_row_weight', max(evnt_cnt), 1 FROM event_fact
    UNION ALL SELECT 'event_on_several_days', count(*), 0
        FROM (SELECT 1 FROM event_fact GROUP BY globaleventid HAVING count(DISTINCT date_key) > 1)
)
"""

FEED_AVAILABILITY = """
WITH delivered AS (
    SELECT file_ts::DATE AS batch_date, hour(file_ts) * 4 + minute(file_ts) // 15 AS slot, is_event
    FROM (SELECT file_ts, true AS is_event FROM event_feed
          UNION ALL SELECT file_ts, false FROM mention_feed)
), every_day AS (
    SELECT unnest(generate_series(min(batch_date), max(batch_date), INTERVAL 1 DAY))::DATE
        AS batch_date
    FROM delivered
), slots AS (
    SELECT batch_date, slot, count(*) FILTER (is_event) AS events,
           count(*) FILTER (NOT is_event) AS mentions
    FROM (FROM every_day, range(96) quarters(slot)) LEFT JOIN delivered USING (batch_date, slot)
    GROUP BY ALL
), gaps AS (
    SELECT *, slot - coalesce(max(slot) FILTER (events > 0 AND mentions > 0)
                              OVER (PARTITION BY batch_date ORDER BY slot), -1) AS gap
    FROM slots
)
SELECT batch_date, sum(events)::BIGINT AS n_events, sum(mentions)::BIGINT AS n_mentions,
       (count(*) FILTER (events > 0))::INT AS event_slots,
       (count(*) FILTER (mentions > 0))::INT AS mention_slots, max(gap)::INT AS longest_gap,
       sum(events) > 0 AND sum(mentions) > 0 AS ready, max(gap) = 0 AS complete
FROM gaps GROUP BY batch_date
"""

FEED_COLUMN_PROFILE = "\nUNION ALL\n".join(
    f"""
    SELECT '{table}' AS table_name, '{c}' AS column_name, count(*) AS n_rows,
           count(*) - count({c}) AS n_null, count(DISTINCT {c}) AS n_distinct,
           max(strlen({c}))::INT AS max_bytes, count(*) FILTER (strlen({c}) > 256) AS n_overlong,
           first({c} ORDER BY n DESC, {c}) AS top_value, coalesce(max(n), 0) AS top_count
    FROM (SELECT {c}, count({c}) OVER (PARTITION BY {c}) AS n FROM {table})"""
    for table, columns in (
        ("event_feed", EVENT_FIELDS),
        ("mention_feed", MENTION_FIELDS),
    )
    for c in columns
)

FIRST_DELIVERIES = f"""
SELECT *, count(*) OVER id AS n_deliveries,
       count(DISTINCT row({", ".join(EVENT_FIELDS)})) OVER id AS n_versions
FROM event_feed WHERE globaleventid IS NOT NULL
WINDOW id AS (PARTITION BY globaleventid)
QUALIFY row_number() OVER (id ORDER BY file_ts, {", ".join(EVENT_FIELDS)}) = 1
"""

LOAD_RECONCILIATION = f"""{WITH_WIDE}
SELECT d AS batch_date,
       (SELECT count(*) FROM event_feed WHERE file_ts::DATE = d) AS n_events,
       (SELECT count(*) FROM mention_feed WHERE file_ts::DATE = d) AS n_mentions,
       (SELECT count(*) FROM located WHERE file_ts::DATE = d) AS n_located,
       (SELECT count(*) FROM pairs WHERE batch_date = d) AS n_pairs,
       (SELECT count(*) FROM filled WHERE batch_date = d AND (
            evntcd IN (SELECT evntcd FROM event_codes) AND actcd IN (SELECT actcd FROM actor_codes)
            AND cntrycd IN (SELECT cntrycd FROM country_codes)
            AND relcd IN (SELECT relcd FROM religion_codes)) IS NOT TRUE) AS n_unmatched,
       (SELECT count(*) FROM wide WHERE batch_date = d) AS n_wide,
       (SELECT count(*) FROM wide WHERE batch_date = d AND {IS_VALID}) AS n_valid,
       (SELECT count(*) FROM wide
        WHERE batch_date = d AND {IS_VALID} AND {parse_date_sql("day")} {IN_CALENDAR}) AS n_facts
FROM (SELECT file_ts::DATE AS d FROM event_feed UNION SELECT file_ts::DATE FROM mention_feed)
"""

_SAME_DAY_MENTIONS = """(SELECT count(*) FROM mention_feed m
    WHERE m.globaleventid = e.globaleventid AND m.file_ts::DATE = e.file_ts::DATE)"""

CODE_TABLE_FINDINGS = WITH_WIDE + for_each_dimension(lambda d: f"""
    SELECT '{d.code_table.name}' AS code_table, code, n_listed, count(*) AS n_events,
           sum(n)::BIGINT AS n_pairs
    FROM (
        SELECT *, (SELECT count(*) FROM {d.code_table.name} WHERE {d.code} = code) AS n_listed
        FROM (SELECT coalesce({d.code}, 'UNKWN') AS code, {_SAME_DAY_MENTIONS} AS n FROM located e)
    ) WHERE n_listed <> 1 GROUP BY ALL""")

REJECTED_VALUES = "\nUNION ALL\n".join(
    f"""
    SELECT globaleventid, file_ts, '{column}' AS column_name, {column} AS raw_value,
           if({column} IS NULL, 'missing', 'malformed') AS reason,
           {_SAME_DAY_MENTIONS} AS n_mentions
    FROM event_feed e WHERE ({is_valid}) IS NOT TRUE"""
    for column, is_valid in {
        "globaleventid": "regexp_full_match(globaleventid, '[0-9]{1,18}')",
        "nummentions": "regexp_full_match(nummentions, '[0-9]{1,9}')",
        "day": f"{parse_date_sql('day')} IS NOT NULL",
        "goldsteinscale": f"{RATING} IS NOT NULL",
    }.items()
)

QUARANTINE_SUMMARY = f"""{WITH_STAGED}
SELECT l.path[9:] AS path,
       CASE WHEN w.line_id IS NULL THEN 'malformed line'
            WHEN actcd IS NULL THEN 'missing actcd' WHEN evntcd IS NULL THEN 'missing evntcd'
            WHEN cntrycd IS NULL THEN 'missing cntrycd' WHEN relcd IS NULL THEN 'missing relcd'
            WHEN regexp_full_match(globaleventid, '[0-9]{{1,18}}') IS NOT TRUE
                THEN 'invalid globaleventid'
            WHEN {parse_date_sql("day")} IS NULL THEN 'invalid day'
            WHEN {RATING} IS NULL THEN 'invalid goldsteinscale'
            ELSE 'invalid nummentions' END AS reason,
       count(*) AS n_lines
FROM landed_lines l LEFT JOIN well_formed w ON l.line_id = w.line_id
WHERE l.path LIKE 'staging/%' AND l.line_id NOT IN (SELECT line_id FROM staged)
GROUP BY ALL
"""

_KEYS_PER_CODE = for_each_dimension(lambda d: f"""
    SELECT '{d.code}', {d.code}, (SELECT count(*) FROM {d.stored.name} WHERE {d.code} = s.{d.code})
    FROM staged s""")

UNRESOLVED_KEYS = f"""{WITH_STAGED}
SELECT *, count(*) AS n_rows
FROM (
    SELECT 'day' AS column_name, day AS value, ({parse_date_sql("day")} {IN_CALENDAR})::BIGINT AS n_keys
    FROM staged UNION ALL {_KEYS_PER_CODE}
) WHERE n_keys <> 1 GROUP BY ALL
"""

REPEATED_FACTS = """
SELECT date_key, n_rows, n_distinct, n_repeated, avg_rating, avg_rating_distinct,
       n_repeated >= n_distinct / 2 AS suspect
FROM (
    SELECT date_key, count(*) AS n_rows, avg(goldstein_scale) AS avg_rating
    FROM event_fact GROUP BY date_key
) JOIN (
    SELECT date_key, count(*) AS n_distinct, count(*) FILTER (copies > 1) AS n_repeated,
           avg(goldstein_scale) AS avg_rating_distinct
    FROM (SELECT *, count(*) AS copies FROM event_fact GROUP BY ALL) GROUP BY date_key
) USING (date_key)
"""

LATE_MENTION_LOSS = """
WITH compared AS (
    SELECT globaleventid, file_ts::DATE AS batch_date,
           EXISTS (SELECT 1 FROM event_feed e WHERE e.globaleventid = m.globaleventid) AS known,
           (SELECT min(m.file_ts::DATE - e.file_ts::DATE) FROM event_feed e
            WHERE e.globaleventid = m.globaleventid AND e.file_ts::DATE <= m.file_ts::DATE) AS lag
    FROM mention_feed m
)
SELECT batch_date,
       CASE WHEN globaleventid IS NULL THEN 'no_id' WHEN NOT known THEN 'orphan'
            WHEN lag IS NULL THEN 'early' WHEN lag = 0 THEN 'same_day' ELSE 'late' END AS status,
       nullif(lag, 0)::INT AS lag_days, count(*) AS n_mentions,
       count(DISTINCT globaleventid) AS n_events
FROM compared GROUP BY ALL
"""

RECOVERED_MENTIONS = f"""{WITH_WIDE}
SELECT m.globaleventid, m.file_ts AS mention_file_ts, e.file_ts AS event_file_ts,
       (m.file_ts::DATE - e.file_ts::DATE)::INT AS lag_days, cntrycd, day, evntcd, goldsteinscale,
       newsource, evntname
FROM mention_feed m JOIN located e
  ON e.globaleventid = m.globaleventid AND m.file_ts::DATE - e.file_ts::DATE BETWEEN 1 AND 7
WHERE NOT EXISTS (SELECT 1 FROM located s
                  WHERE s.globaleventid = m.globaleventid AND s.file_ts::DATE = m.file_ts::DATE)
QUALIFY rank() OVER (PARTITION BY m.globaleventid, m.file_ts ORDER BY e.file_ts DESC) = 1
"""
