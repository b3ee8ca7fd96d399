"""DuckDB SQL equivalents of the previews and dry runs."""

from newsgauge.model import DIMENSIONS, KEYS, STAR_TABLES
from newsgauge.operators.sql import (
    CALENDAR_COLUMNS,
    IN_CALENDAR,
    IS_VALID,
    JOIN_EXTENDED_MEMBERS,
    JOIN_MEMBERS_BY_CODE,
    JOIN_MEMBERS_BY_KEY,
    MEASURES,
    RATING,
    WIDE_COLUMNS,
    WITH_FACTS,
    WITH_STAGED,
    WITH_WIDE,
    for_each_dimension,
    labels,
    parse_date_sql,
    rounded_mean,
)

RENAMED_MENTIONS = """
SELECT globaleventid, tbrmved1 AS event_time, tbrmved2 AS mention_time, tbrmved3 AS mention_type,
       newsource AS outlet, evntname AS article, file_ts
FROM mention_feed
"""

EVENTS_BY_ROLE = """
SELECT * RENAME (cntrycd AS actor1countrycode, actorname AS actor1name,
                 actcd AS actor1type1code, relcd AS actor1religion1code)
FROM event_feed
"""

EVENTS_WITH_FALLBACKS = f"{WITH_WIDE} SELECT * FROM fallen_back"

LOCATED_EVENTS = f"{WITH_WIDE} SELECT * FROM located"

EVENT_MONTHS = (
    "SELECT globaleventid, day, substr(month, 5, 2) AS month, year FROM event_feed"
)

TYPED_EVENTS = f"""
SELECT if(globaleventid SIMILAR TO '[0-9]{{1,18}}', try_cast(globaleventid AS BIGINT), NULL)
           AS globaleventid,
       {parse_date_sql("day")} AS event_date, {RATING} AS goldstein_scale,
       if(regexp_full_match(nummentions, '[0-9]{{1,9}}'), try_cast(nummentions AS INT), NULL)
           AS num_mentions
FROM event_feed
"""

MENTION_ESSENTIALS = (
    "SELECT globaleventid, newsource, evntname, file_ts FROM mention_feed"
)

RAW_PAIRS = f"{WITH_WIDE} SELECT * FROM pairs"

FILLED_PAIRS = f"{WITH_WIDE} SELECT * FROM filled"

ALL_WIDE_ROWS = f"{WITH_WIDE} SELECT * FROM wide"

BACKFILLED_WIDE_ROWS = (
    f"{ALL_WIDE_ROWS} WHERE batch_date BETWEEN '2019-01-01' AND '2019-01-14'"
)

ARCHIVED_WIDE_ROWS = f"""{WITH_WIDE}
SELECT * EXCLUDE (batch_date) REPLACE (nullif(year, '') AS year, nullif(month, '') AS month)
FROM wide
"""

ARCHIVE_FOLDERS = f"""
SELECT year, month, count(*) AS n_rows, count(DISTINCT globaleventid) AS n_events,
       count(DISTINCT evntname) AS n_articles
FROM ({ARCHIVED_WIDE_ROWS}) GROUP BY ALL
"""

WELL_FORMED_ROWS = f"{WITH_STAGED} SELECT {WIDE_COLUMNS} FROM well_formed"

STAGED_ROWS = f"{WITH_STAGED} SELECT {WIDE_COLUMNS} FROM staged"

STAGED_FACTS = f"""{WITH_STAGED}
SELECT globaleventid, event_date, actcd, evntcd, cntrycd, relcd, {MEASURES} FROM typed
"""

FACTS_WITH_MEMBER_KEYS = f"""{WITH_STAGED}
SELECT globaleventid, event_date, actor_key, evntcls_key, evntloc_key, evntcat_key, {MEASURES}
FROM typed {JOIN_MEMBERS_BY_CODE}
"""

FACTS_WITH_DATE_KEY = f"""{WITH_STAGED}
SELECT globaleventid, actcd, evntcd, cntrycd, relcd, {MEASURES}, date_key
FROM typed WHERE event_date {IN_CALENDAR}
"""

KEYED_FACTS = f"""{WITH_STAGED}
SELECT globaleventid, date_key, actor_key, evntcls_key, evntloc_key, evntcat_key, {MEASURES}
FROM typed {JOIN_MEMBERS_BY_CODE} WHERE event_date {IN_CALENDAR}
"""

FACT_ROWS_BY_LOAD = f"""
SELECT 'imported' AS load_id, date_key, count(*) AS n_rows FROM event_fact GROUP BY ALL
UNION ALL
SELECT 'landed', date_key, count(*) FROM ({KEYED_FACTS}) GROUP BY ALL
"""

PRODUCTION_FACTS = f"""{WITH_STAGED}
SELECT globaleventid, date_key, actcd, evntcd, cntrycd, relcd, {MEASURES}
FROM typed {JOIN_EXTENDED_MEMBERS} WHERE event_date {IN_CALENDAR}
"""

STAGED_MEMBERS = WITH_STAGED + for_each_dimension(lambda d: f"""
    SELECT '{d.staged.name}' AS dimension, {d.code} AS code, {labels(d)} AS labels,
           count(*) OVER (PARTITION BY {d.code}) AS n_variants
    FROM (SELECT DISTINCT {", ".join(d.columns)} FROM staged)""")

STAGED_VARIANTS = WITH_STAGED + for_each_dimension(lambda d: f"""
    SELECT '{d.stored.name}' AS dimension, {d.code} AS code, {labels(d)} AS labels
    FROM (SELECT DISTINCT {", ".join(d.columns)} FROM staged)""")

UNSEEN_VARIANTS = WITH_STAGED + for_each_dimension(lambda d: f"""
    SELECT '{d.stored.name}' AS dimension, {d.code} AS code, {labels(d)} AS labels
    FROM (SELECT DISTINCT {", ".join(d.columns)} FROM staged)
    WHERE {d.code} NOT IN (SELECT {d.code} FROM {d.stored.name})""")

# Omits the surrogate keys of new members because their assignment order is unspecified.
MEMBERS_AFTER_LOAD = WITH_STAGED + for_each_dimension(
    lambda d: f"""
    SELECT '{d.stored.name}' AS dimension, {d.code} AS code, {d.key} AS stored_key,
           {labels(d)} AS labels
    FROM {d.stored.name}
    UNION ALL
    SELECT '{d.stored.name}', {d.code}, NULL, {labels(d)}
    FROM staged WHERE {d.code} NOT IN (SELECT {d.code} FROM {d.stored.name})
    QUALIFY row_number() OVER (PARTITION BY {d.code} ORDER BY {", ".join(d.labels)}) = 1"""
)

STABILITY_FROM_FEEDS = f"""{WITH_WIDE}, valid AS (
    SELECT {RATING} AS rating, day, min(continent) OVER (PARTITION BY cntrycd) AS continent
    FROM wide WHERE {IS_VALID}
)
SELECT continent, {rounded_mean("rating")} AS avg_rating, count(*) AS n_rows
FROM valid WHERE day LIKE '201902%' GROUP BY continent
"""

_DECLARED_COLUMNS = ", ".join(
    f"('{table.layer}', '{table.name}', {ordinal}, '{column}', '{data_type}')"
    for table in STAR_TABLES
    for ordinal, (column, data_type) in enumerate(table.types.items(), start=1)
)

EMPTY_TABLE_COLUMNS = f"""
SELECT *, 0::BIGINT AS n_rows
FROM (VALUES {_DECLARED_COLUMNS}) declared(layer, table_name, ordinal, column_name, data_type)
"""

_MEMBER_COUNTS = for_each_dimension(
    lambda d: f"SELECT '{d.stored.name}', count(*) FROM {d.stored.name}"
)

ADOPTED_TABLE_COLUMNS = f"""
SELECT declared.* REPLACE (coalesce(n, 0) AS n_rows)
FROM ({EMPTY_TABLE_COLUMNS}) declared
LEFT JOIN (SELECT 'event_fact' AS name, count(*) AS n FROM event_fact UNION ALL {_MEMBER_COUNTS})
  ON name = table_name
"""

FILLED_TABLES = f"""
SELECT 'date_dim' AS table_name, true AS filled, 154::BIGINT AS n_rows
UNION ALL
SELECT 'event_fact', count(*) = 0,
       if(count(*) = 0, (SELECT count(*) FROM ({KEYED_FACTS})), count(*))
FROM event_fact
"""

EXTENDED_CALENDAR = f"""
WITH span AS (
    SELECT least(min({parse_date_sql("day")}), DATE '2019-01-01') AS first,
           greatest(max({parse_date_sql("day")}), DATE '2019-06-03') AS last
    FROM event_feed
)
SELECT {CALENDAR_COLUMNS}, date NOT {IN_CALENDAR} AS is_new
FROM (SELECT unnest(generate_series(first, last, INTERVAL 1 DAY))::DATE AS date FROM span)
"""

EVENT_GRAIN_FACTS = """
SELECT globaleventid, date_key, actor_key, evntcls_key, evntloc_key, evntcat_key, actorname,
       goldstein_scale, num_mentions, count(*) AS n_rows,
       count(DISTINCT evntname) FILTER (evntname <> 'UNKWN') AS n_articles
FROM event_fact GROUP BY ALL
"""

# Omits the current surrogate key because it is unspecified for inserted members.
REFRESHED_LOCATIONS = """
WITH listed AS (
    SELECT cntrycd, count(*) AS n, any_value(continent) AS continent, any_value(region) AS region,
           any_value(cntry) AS cntry
    FROM (SELECT DISTINCT * FROM country_codes WHERE cntrycd IS NOT NULL) GROUP BY cntrycd
)
SELECT cntrycd, d.evntloc_key AS stored_key, if(n = 1, l.continent, d.continent) AS continent,
       if(n = 1, l.region, d.region) AS region, if(n = 1, l.cntry, d.cntry) AS cntry,
       CASE WHEN d.evntloc_key IS NULL THEN 'inserted'
            WHEN n IS NULL THEN 'unlisted'
            WHEN n > 1 THEN 'conflict'
            WHEN l.continent IS DISTINCT FROM d.continent OR l.region IS DISTINCT FROM d.region
              OR l.cntry IS DISTINCT FROM d.cntry THEN 'updated'
            ELSE 'unchanged' END AS status,
       (SELECT count(*) FROM event_fact f WHERE f.evntloc_key = d.evntloc_key) AS n_facts
FROM evntloc_dim d FULL JOIN listed l USING (cntrycd)
WHERE d.evntloc_key IS NOT NULL OR n = 1
"""

MERGED_DAILY_SUMMARY = f"""
SELECT date_key, cntrycd, count(*) AS n_rows, count(rating) AS n_rated,
       coalesce(sum(rating), 0)::DECIMAL(20,1) AS rating_sum,
       CASE WHEN bool_and(is_new) THEN 'inserted' WHEN bool_or(is_new) THEN 'updated'
            ELSE 'kept' END AS status
FROM (
    ({WITH_FACTS} SELECT date_key, cntrycd, rating, false AS is_new FROM facts)
    UNION ALL
    ({WITH_STAGED}
     SELECT date_key, cntrycd, goldstein_scale, true FROM typed WHERE event_date {IN_CALENDAR})
) GROUP BY date_key, cntrycd
"""

_LACKS_MEMBER = " OR ".join(f"{key} IS NULL" for key in KEYS)

RECOVERED_FACTS = f"""{WITH_STAGED}
SELECT globaleventid, date_key, actcd, evntcd, cntrycd, relcd, {MEASURES},
       CASE WHEN event_date {IN_CALENDAR} THEN 'member' WHEN {_LACKS_MEMBER} THEN 'both'
            ELSE 'calendar' END AS held_for
FROM typed {JOIN_EXTENDED_MEMBERS} WHERE event_date NOT {IN_CALENDAR} OR {_LACKS_MEMBER}
"""

RESTORED_FACTS = f"""
SELECT f.* REPLACE (nullif(evntname, '') AS evntname, nullif(actorname, '') AS actorname),
       nullif(actdesc, '') AS actdesc, nullif(evntdesc, '') AS evntdesc,
       nullif(cntry, '') AS cntry, nullif(reldesc, '') AS reldesc
FROM event_fact f {JOIN_MEMBERS_BY_KEY.replace("JOIN", "LEFT JOIN")}
"""

_SURVIVING_KEYS = ", ".join(
    f"""coalesce((SELECT min(b.{d.key}) FROM {d.stored.name} a JOIN {d.stored.name} b
                  USING ({d.code}) WHERE a.{d.key} = f.{d.key}), {d.key}) AS {d.key}"""
    for d in DIMENSIONS
)

FACTS_OF_MERGED_MEMBERS = f"""
SELECT * EXCLUDE (n), sum(n)::BIGINT AS n_before, max(n) AS n_after
FROM (SELECT * REPLACE ({_SURVIVING_KEYS})
      FROM (SELECT *, count(*) AS n FROM event_fact GROUP BY ALL) f)
GROUP BY ALL
"""
