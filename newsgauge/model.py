"""Schema definitions for every feed, code table and warehouse table.

Text files map to these schemas by position, so column order is part of each definition.
"""

from __future__ import annotations

import calendar
from dataclasses import dataclass, replace
from datetime import date, timedelta

# Placeholder for a value missing from the feed.
UNKNOWN = "UNKWN"

# Metadata column identifying the load that a stored row came from.
LOAD_ID = "load_id"
# Partition column holding a stored row's month, as yyyyMM.
MONTH = "year_month"

RATING = "goldstein_scale"
RATING_TYPE = "decimal(3,1)"

# Warehouse layers; each is a directory of tables.
RAW = "raw"
STAGING = "staging"
PRODUCTION = "production"
CONTROL = "control"


@dataclass(frozen=True)
class Period:
    """An inclusive date range. It is empty if ``first`` is after ``last``."""

    first: date
    last: date

    @classmethod
    def month(cls, year: int, month: int) -> Period:
        return cls(
            date(year, month, 1), date(year, month, calendar.monthrange(year, month)[1])
        )

    @property
    def n_days(self) -> int:
        return max(0, (self.last - self.first).days + 1)

    def days(self) -> list[date]:
        return [self.first + timedelta(days=offset) for offset in range(self.n_days)]


# The range covered by a new warehouse's date dimension.
CALENDAR = Period(date(2019, 1, 1), date(2019, 6, 3))


@dataclass(frozen=True)
class Table:
    """A named table schema. Each field is ``"name type"``, or just a name for a string column.

    A ``by_load`` table is partitioned by ``load_id``, so that rerunning a load overwrites only that
    load's rows. A ``by_month`` table is partitioned by the month of its ``date_key``, below any
    load partition, so that reports can prune to the months they need.
    """

    layer: str
    name: str
    fields: tuple[str, ...]
    by_load: bool = False
    by_month: bool = False

    @property
    def types(self) -> dict[str, str]:
        parts = (field.partition(" ") for field in self.fields)
        return {name: data_type or "string" for name, _, data_type in parts}

    @property
    def columns(self) -> list[str]:
        return list(self.types)

    @property
    def schema(self) -> str:
        return ", ".join(
            f"`{name}` {data_type}" for name, data_type in self.types.items()
        )

    @property
    def partitions(self) -> list[str]:
        return [LOAD_ID] * self.by_load + [MONTH] * self.by_month

    def plus(self, *fields: str) -> Table:
        """Return a copy of this table with ``fields`` appended."""
        return replace(self, fields=(*self.fields, *fields))


@dataclass(frozen=True)
class Dimension:
    """A coded event attribute, with its manually maintained code table and dimension tables."""

    name: str
    key: str
    code: str
    code_table: Table
    code_file: str

    @property
    def columns(self) -> list[str]:
        return self.code_table.columns

    @property
    def labels(self) -> list[str]:
        return [column for column in self.columns if column != self.code]

    @property
    def staged(self) -> Table:
        return Table(STAGING, f"{self.name}_stgdim", self.code_table.fields)

    @property
    def stored(self) -> Table:
        fields = (f"{self.key} bigint", *self.code_table.fields)
        return Table(PRODUCTION, f"{self.name}_dim", fields)

    @property
    def conflicts(self) -> Table:
        """The control table listing every label set of codes that arrived with more than one."""
        return Table(CONTROL, f"{self.name}_conflicts", ("code", "labels"))


def _text(names: str) -> tuple[str, ...]:
    return tuple(names.split())


# The leading fields of an event line and of a mention line, in file order.
EVENT_FIELDS = _text("""
    globaleventid day month year fractiondate
    actor1code actorname cntrycd actor1knowngroupcode actor1ethniccode
    relcd actor1religion2code actcd actor1type2code actor1type3code
    actor2code actor2name actor2countrycode actor2knowngroupcode actor2ethniccode
    actor2religion1code actor2religion2code actor2type1code actor2type2code actor2type3code
    isrootevent evntcd eventbasecode eventrootcode quadclass
    goldsteinscale nummentions numsources numarticles
    """)
MENTION_FIELDS = _text("globaleventid tbrmved1 tbrmved2 tbrmved3 newsource evntname")

EVENT_FEED = Table(
    RAW, "event_feed", (*EVENT_FIELDS, "file_ts timestamp_ntz"), by_load=True
)
MENTION_FEED = Table(
    RAW, "mention_feed", (*MENTION_FIELDS, "file_ts timestamp_ntz"), by_load=True
)
# A second provider's data on the same news, keyed by its own event ids.
CODING_FIELDS = _text(
    "day evntcd eventrootcode actorname cntrycd actor2name actor2countrycode goldsteinscale"
)
PARTNER_EVENTS = Table(
    RAW,
    "partner_events",
    ("globaleventid bigint", *CODING_FIELDS, "file_ts timestamp_ntz"),
)
PARTNER_MENTIONS = Table(
    RAW, "partner_mentions", ("globaleventid bigint", "newsource", "evntname")
)
LANDED_LINES = Table(RAW, "landed_lines", ("path", "line"))

EVENT_CODES = Table(
    RAW,
    "event_codes",
    _text(
        "envtclscd envtclsdesc evntypcd evnttypdesc evntsubtypcd evntsubtypdesc evntcd evntdesc"
    ),
)
ACTOR_CODES = Table(RAW, "actor_codes", _text("actcd actdesc acttypcd acttypdesc"))
COUNTRY_CODES = Table(RAW, "country_codes", _text("cntrycd continent region cntry"))
RELIGION_CODES = Table(RAW, "religion_codes", _text("relcd reldesc relcat"))

ACTOR = Dimension("actorclass", "actor_key", "actcd", ACTOR_CODES, "actorclass.json")
EVENT_CLASS = Dimension(
    "evntclass", "evntcls_key", "evntcd", EVENT_CODES, "events.json"
)
LOCATION = Dimension(
    "evntloc", "evntloc_key", "cntrycd", COUNTRY_CODES, "eventloc.json"
)
RELIGION = Dimension("evntcat", "evntcat_key", "relcd", RELIGION_CODES, "eventcat.json")
DIMENSIONS = (ACTOR, EVENT_CLASS, LOCATION, RELIGION)
CODES = tuple(dimension.code for dimension in DIMENSIONS)
KEYS = tuple(dimension.key for dimension in DIMENSIONS)

# One row per event and mention, with the labels of its four codes, in staging file order.
WIDE_ROWS = Table(
    STAGING,
    "wide_rows",
    _text("""
        relcd cntrycd actcd evntcd globaleventid day month year
        evntname actorname newsource goldsteinscale nummentions
        envtclscd envtclsdesc evntypcd evnttypdesc evntsubtypcd evntsubtypdesc evntdesc
        actdesc acttypcd acttypdesc continent region cntry reldesc relcat
        """),
    by_load=True,
)

_FACT_DETAILS = (
    "evntname",
    "actorname",
    f"{RATING} {RATING_TYPE}",
    "num_mentions int",
    "evnt_cnt int",
)
STAGED_FACT = Table(
    STAGING,
    "staged_fact",
    ("globaleventid bigint", "event_date date", *CODES, *_FACT_DETAILS),
    by_load=True,
)
EVENT_FACT = Table(
    PRODUCTION,
    "event_fact",
    (
        "globaleventid bigint",
        "date_key int",
        *(f"{key} bigint" for key in KEYS),
        *_FACT_DETAILS,
    ),
    by_load=True,
    by_month=True,
)
DATE_DIM = Table(
    PRODUCTION,
    "date_dim",
    (
        "datekey int",
        "date date",
        "dayofweekname",
        "dayofweek int",
        "dayofmonth int",
        "dayofyear int",
        "calendarweek int",
        "calendarmonthname",
        "calendarmonth int",
        "calendaryear int",
        "lastdayinmonth",
    ),
)

STAR_TABLES = (
    WIDE_ROWS,
    STAGED_FACT,
    *(dimension.staged for dimension in DIMENSIONS),
    EVENT_FACT,
    *(dimension.stored for dimension in DIMENSIONS),
    DATE_DIM,
)

# Lines rejected during a load.
QUARANTINE = Table(CONTROL, "quarantine", ("path", "line", "reason"), by_load=True)
# Loads that passed the staging quality checks and are not yet in the production fact table.
PENDING_LOADS = Table(CONTROL, "pending_loads", (LOAD_ID,))
# Feed files whose day is completely loaded.
LOADED_FILES = Table(
    CONTROL, "loaded_files", ("feed", "file_ts timestamp_ntz", "n_rows bigint")
)
# Staging files and directories that have been ingested.
DELIVERIES = Table(CONTROL, "deliveries", (LOAD_ID, "name", "taken_at timestamp"))
# Early-arriving facts: staged rows waiting for a calendar date, a dimension member, or both.
HELD_FACTS = Table(
    CONTROL, "held_facts", (*STAGED_FACT.fields, "held_for"), by_load=True
)
# Dimension members that were merged into another member with the same code.
MERGED_MEMBERS = Table(
    CONTROL,
    "merged_members",
    ("dimension", "removed_key bigint", "surviving_key bigint"),
)

CONTROL_TABLES = (
    QUARANTINE,
    PENDING_LOADS,
    LOADED_FILES,
    DELIVERIES,
    HELD_FACTS,
    MERGED_MEMBERS,
    *(dimension.conflicts for dimension in DIMENSIONS),
)

EVENT_GRAIN = ("globaleventid", "date_key", *KEYS, "actorname", RATING, "num_mentions")
EVENT_GRAIN_FACT = Table(
    PRODUCTION,
    "event_grain_fact",
    (
        *(f"{column} {EVENT_FACT.types[column]}" for column in EVENT_GRAIN),
        "n_rows bigint",
        "n_articles bigint",
    ),
)

_DAILY_TOTAL_FIELDS = (
    "date_key int",
    "cntrycd",
    "n_rows bigint",
    "n_rated bigint",
    "rating_sum decimal(20,1)",
)
DAILY_SUMMARY = Table(
    PRODUCTION,
    "daily_summary",
    (*_DAILY_TOTAL_FIELDS, "first_load", "last_load"),
    by_month=True,
)
# Each load's contribution to the daily summary, with its merge sequence number.
SUMMARY_PARTS = Table(
    CONTROL, "summary_parts", (*_DAILY_TOTAL_FIELDS, "turn bigint"), by_load=True
)

# Tables derived from the fact table.
DERIVED_TABLES = (EVENT_GRAIN_FACT, DAILY_SUMMARY, SUMMARY_PARTS)
