"""Final job of a load: merge the staged star schema into production.

Dimension members are written before the facts that reference them, so an interrupted run leaves at
worst some unused members, and a rerun completes it. Rows whose keys cannot be resolved yet are held
rather than dropped. A later load releases them once their date and dimension members exist.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from newsgauge.model import (
    CALENDAR,
    DATE_DIM,
    DIMENSIONS,
    EVENT_FACT,
    HELD_FACTS,
    LOAD_ID,
    MERGED_MEMBERS,
    PENDING_LOADS,
    STAGED_FACT,
    Dimension,
    Period,
    Table,
)
from newsgauge.operators.calendar import (
    build_calendar,
    resolve_date_key,
    get_date_bounds,
)
from newsgauge.operators.dimensions import (
    codes_to_keys,
    to_variant_listing,
    next_surrogate_key,
    deduplicate_by_code,
    filter_new_codes,
    assign_surrogate_keys,
)
from newsgauge.operators.joins import lookup_join
from newsgauge.plans.stage import pending_loads, staged_members
from newsgauge.plans.summary import refresh_summary
from newsgauge.quality.checks import check_table, enforce_checks
from newsgauge.quality.gates import check_dimensions
from newsgauge.session import run_concurrently
from newsgauge.sources.database import Database
from newsgauge.sources.delimited import read_prefix, read_text, write_text
from newsgauge.sources.scratch import materialize, materialize_with_metrics
from newsgauge.sources.tables import ByDimension
from newsgauge.sources.warehouse import IMPORTED_LOAD_ID, Warehouse

# Released facts are stored under an ID made of the original load ID, this marker and a number.
RELEASED_ID_MARKER = "+released-"

_log = logging.getLogger(__name__)


def load_pending(
    warehouse: Warehouse, calendar: Period = CALENDAR, export_dir: str | None = None
) -> list[str]:
    """Promote pending loads and resolvable held rows to production and return their load IDs."""
    released = release_held_rows(warehouse)
    loads = pending_loads(warehouse)
    if loads:
        staged = warehouse.read(STAGED_FACT, loads)
        enforce_checks(
            check_table(STAGED_FACT.name, staged.limit(1), {}), "staged star gate"
        )
        update_dimensions(warehouse, staged_members(warehouse), calendar)
        load_staged(warehouse, staged, loads, export_dir)
        warehouse.clear(PENDING_LOADS)
    return released + loads


def update_dimensions(
    warehouse: Warehouse, candidates: ByDimension, calendar: Period = CALENDAR
) -> None:
    """Insert new members, populate the calendar if empty, and validate all five dimensions."""
    jobs = [partial(add_members, warehouse, d, df) for d, df in candidates.items()]
    run_concurrently(
        warehouse.spark, [*jobs, partial(fill_calendar, warehouse, calendar)]
    )
    enforce_checks(
        check_dimensions(warehouse.members(), warehouse.read(DATE_DIM)),
        "dimension gate",
    )


def add_members(
    warehouse: Warehouse, dimension: Dimension, candidates: DataFrame
) -> int:
    """Insert one member per new code in the distinct ``candidates`` and return the number inserted.

    Existing members are never updated. A new code with multiple label variants takes the smallest,
    because a second member would duplicate its facts. All its variants are recorded as conflicts.
    """
    stored = warehouse.read(dimension.stored)
    new_variants = filter_new_codes(candidates, stored, dimension)
    deduplicated, metrics = materialize_with_metrics(
        deduplicate_by_code(new_variants, dimension),
        codes=F.count("*"),
        conflicts=F.expr("count_if(n_variants > 1)"),
    )
    if metrics["conflicts"]:
        record_label_conflicts(warehouse, dimension, new_variants)
    if metrics["codes"]:
        new_members = assign_surrogate_keys(
            deduplicated, dimension, first_unused_key(warehouse, dimension)
        )
        warehouse.append(dimension.stored, new_members)
    return metrics["codes"]


def first_unused_key(warehouse: Warehouse, dimension: Dimension) -> int:
    """Return the next surrogate key after the highest assigned, including keys removed by merges."""
    removed = warehouse.read(MERGED_MEMBERS).filter(
        F.col("dimension") == dimension.stored.name
    )
    active_keys = warehouse.read(dimension.stored).select(dimension.key)
    return next_surrogate_key(
        active_keys.union(removed.select("removed_key")), dimension
    )


def record_label_conflicts(
    warehouse: Warehouse, dimension: Dimension, candidates: DataFrame
) -> None:
    """Record the variants of codes with conflicting labels, skipping those already recorded."""
    conflicts = to_variant_listing(candidates, dimension).filter("n_variants > 1")
    table = dimension.conflicts
    warehouse.append(
        table, conflicts.join(warehouse.read(table), table.columns, "left_anti")
    )


def fill_calendar(warehouse: Warehouse, period: Period) -> bool:
    """Populate the date dimension for ``period`` only if it is empty."""
    return warehouse.append_if_empty(DATE_DIM, build_calendar(warehouse.spark, period))


def cover_dates(warehouse: Warehouse, dates: DataFrame) -> None:
    """Extend the date dimension to a contiguous range that includes every given ``date``."""
    stored = warehouse.read(DATE_DIM).select("date")
    if bounds := get_date_bounds(dates.select("date").union(stored), "date"):
        calendar = build_calendar(warehouse.spark, bounds)
        warehouse.append(DATE_DIM, calendar.join(stored, "date", "left_anti"))


def cover_held_days(warehouse: Warehouse) -> None:
    """Extend the date dimension to include the event date of every held row."""
    cover_dates(warehouse, warehouse.read(HELD_FACTS).selectExpr("event_date AS date"))


def resolve_keys(warehouse: Warehouse, staged: DataFrame) -> DataFrame:
    """Replace the codes and date in typed rows with dimension keys, dropping unmatched rows."""
    return resolve_date_key(
        codes_to_keys(staged, warehouse.members()), warehouse.read(DATE_DIM)
    )


def with_hold_reason(warehouse: Warehouse, staged: DataFrame) -> DataFrame:
    """Add ``held_for`` to typed rows: ``calendar``, ``member``, ``both``, or null if resolvable."""
    lookups = {
        d.code: members.select(d.code) for d, members in warehouse.members().items()
    }
    has_members = " AND ".join(f"has_{code} IS NOT NULL" for code in lookups)
    lookups["event_date"] = warehouse.read(DATE_DIM).selectExpr("date AS event_date")
    for column, values in lookups.items():
        lookup = values.distinct().selectExpr(column, f"true AS has_{column}")
        staged = lookup_join(staged, lookup, column, "left")
    reason = f"""CASE WHEN has_event_date IS NULL THEN if({has_members}, 'calendar', 'both')
                      WHEN NOT ({has_members}) THEN 'member' END"""
    return staged.withColumn("held_for", F.expr(reason)).drop(
        *(f"has_{name}" for name in lookups)
    )


def find_unresolved_rows(warehouse: Warehouse, staged: DataFrame) -> DataFrame:
    """Return the typed rows that ``resolve_keys`` drops, with the reason in ``held_for``."""
    return with_hold_reason(warehouse, staged).filter("held_for IS NOT NULL")


def load_staged(
    warehouse: Warehouse,
    staged: DataFrame,
    loads: Sequence[str],
    export_dir: str | None = None,
    held: DataFrame | None = None,
) -> int:
    """Write the loads' typed rows as facts, hold unresolved rows, and return the number held.

    If the result of ``find_unresolved_rows`` is available, pass it as ``held`` to avoid a scan.
    """
    held = find_unresolved_rows(warehouse, staged) if held is None else held
    return store_loads(
        warehouse, resolve_keys(warehouse, staged), held, loads, export_dir
    )


def store_loads(
    warehouse: Warehouse,
    keyed: DataFrame,
    held: DataFrame,
    loads: Sequence[str],
    export_dir: str | None = None,
) -> int:
    """Overwrite the loads' stored, held and released rows and return the number now held."""

    def write_held_rows() -> int:
        observation = Observation()
        warehouse.replace_loads(
            HELD_FACTS, held.observe(observation, F.expr("count(*) AS n")), loads
        )
        return observation.get["n"]

    load_ids = set(loads)
    release_ids = [
        id_
        for id_ in warehouse.loads(EVENT_FACT)
        if id_.rpartition(RELEASED_ID_MARKER)[0] in load_ids
    ]
    write_facts = partial(
        store_facts, warehouse, keyed, [*loads, *release_ids], export_dir
    )
    n_held, _ = run_concurrently(warehouse.spark, [write_held_rows, write_facts])
    if n_held:
        _log.warning("%d rows are held for a calendar day or a member", n_held)
    return n_held


def release_held_rows(warehouse: Warehouse) -> list[str]:
    """Move held rows whose keys now resolve into the fact table and return their release IDs.

    Each ID ends with its load's held row count before the release. A retry therefore overwrites a
    release that was interrupted before its held rows were removed, but never a completed one.
    """
    if not warehouse.holds(HELD_FACTS):
        return []
    held = with_hold_reason(warehouse, warehouse.read(HELD_FACTS))
    releases = materialize(
        held.groupBy(LOAD_ID)
        .agg(F.count("*").alias("n_before"), F.count("held_for").alias("n_after"))
        .filter("n_after < n_before")
        .selectExpr(
            LOAD_ID, f"{LOAD_ID} || '{RELEASED_ID_MARKER}' || n_before AS release"
        )
    )
    release_by_load = dict(releases.collect())
    if release_by_load:
        joined = materialize(lookup_join(held, releases, LOAD_ID))
        resolvable = joined.filter("held_for IS NULL").withColumn(
            LOAD_ID, F.col("release")
        )
        store_facts(
            warehouse,
            resolve_keys(warehouse, resolvable),
            list(release_by_load.values()),
        )
        warehouse.replace_loads(
            HELD_FACTS, joined.filter("held_for IS NOT NULL"), release_by_load
        )
    return sorted(release_by_load.values())


def store_facts(
    warehouse: Warehouse,
    keyed: DataFrame,
    loads: Sequence[str],
    export_dir: str | None = None,
) -> None:
    """Write the loads' keyed rows to the fact table, overwriting any previous attempt.

    If ``export_dir`` is set, it is first overwritten with the rows as text, partitioned by load.
    The fact table is then loaded from those files, so downstream systems get exactly what was stored.
    """
    if export_dir:
        schema = EVENT_FACT.plus(LOAD_ID)
        write_text(
            keyed.selectExpr(*schema.columns),
            export_dir,
            "overwrite",
            "none",
            [LOAD_ID],
        )
        keyed = read_text(warehouse.spark, export_dir, schema)
    warehouse.replace_loads(EVENT_FACT, keyed, loads)
    refresh_summary(warehouse, loads)


def export_table(
    df: DataFrame, table: Table, export_dir: str, compression: str = "gzip"
) -> None:
    """Overwrite ``export_dir`` with the rows as compressed text, in the table's column order."""
    write_text(df.selectExpr(*table.columns), export_dir, "overwrite", compression)


def import_export(
    warehouse: Warehouse, table: Table, prefix: str, load_id: str = IMPORTED_LOAD_ID
) -> None:
    """Append all text files under ``prefix`` to a table, applying its schema by position.

    If any row does not match the schema, the load fails and nothing is written.
    """
    df = read_prefix(warehouse.spark, prefix, table)
    warehouse.append(table, df.withColumn(LOAD_ID, F.lit(load_id)))
    if table == EVENT_FACT:
        refresh_summary(warehouse, [load_id])


def export_facts_from_database(
    spark: SparkSession,
    database: Database,
    export_dir: str,
    names: Mapping[str, str] | None = None,
) -> None:
    """Resolve a database's staged facts against its own dimensions and export them as text.

    ``names`` maps this library's table names to the database's where they differ. Rows without a
    matching member or calendar date are skipped and remain in the database's staged fact table.
    """
    names = names or {}
    dimension_tables = [DATE_DIM, *(dimension.stored for dimension in DIMENSIONS)]
    calendar, *members = database.copy_out(spark, dimension_tables, names)
    staged = database.read(
        spark, STAGED_FACT, names.get(STAGED_FACT.name), "globaleventid"
    )
    keyed = resolve_date_key(
        codes_to_keys(staged, dict(zip(DIMENSIONS, members))), calendar
    )
    export_table(keyed, EVENT_FACT, export_dir, "none")
