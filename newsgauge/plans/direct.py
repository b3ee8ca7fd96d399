"""Load deliveries directly into the production star schema, bypassing the staging star schema."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsgauge.model import CALENDAR, DIMENSIONS, WIDE_ROWS, Period
from newsgauge.operators.dimensions import count_code_combinations, distinct_variants
from newsgauge.operators.staging import with_typed_columns
from newsgauge.plans.production import (
    fill_calendar,
    load_staged,
    find_unresolved_rows,
    update_dimensions,
)
from newsgauge.plans.stage import store_lines
from newsgauge.sources.deliveries import (
    build_delivery_batch,
    record_delivery_batch,
    list_pending_deliveries,
)
from newsgauge.sources.files import Folder
from newsgauge.sources.scratch import materialize, materialize_counted, scratch_scope
from newsgauge.sources.warehouse import Warehouse


def load_pending_deliveries(
    warehouse: Warehouse,
    staging_dir: str,
    archive_dir: str,
    calendar: Period = CALENDAR,
) -> list[str]:
    """Load and archive all pending deliveries in a staging folder, and return the new load IDs.

    Safe to rerun whenever producers deliver files, even if they reuse file names.
    """
    staging_folder = Folder(warehouse.spark, staging_dir)
    return load_deliveries(
        warehouse,
        staging_folder,
        list_pending_deliveries(staging_folder),
        archive_dir,
        calendar,
    )


def load_deliveries(
    warehouse: Warehouse,
    staging_folder: Folder,
    delivery_names: Sequence[str],
    archive_dir: str,
    calendar: Period = CALENDAR,
    lines: DataFrame | None = None,
) -> list[str]:
    """Write the deliveries' wide rows, dimension members and facts, then record and archive them.

    Each step overwrites the output of any earlier attempt on the same content, so a failed run can
    safely be retried. A delivery with only invalid lines is quarantined without blocking the rest.
    """
    with scratch_scope():
        if batch := build_delivery_batch(
            warehouse, staging_folder, delivery_names, lines
        ):
            n_rows = store_lines(warehouse, batch.lines, batch.loads)
            typed_df = with_typed_columns(warehouse.read(WIDE_ROWS, batch.loads))
            held_df = (
                _extend_dimensions(warehouse, typed_df, calendar) if n_rows else None
            )
            load_staged(warehouse, typed_df, batch.loads, held=held_df)
            record_delivery_batch(warehouse, batch)
    staging_folder.archive(delivery_names, archive_dir)
    return batch.loads if batch else []


def _extend_dimensions(
    warehouse: Warehouse, typed_df: DataFrame, calendar: Period
) -> DataFrame:
    """Insert missing dimension members for typed wide rows, and return the rows still to be held.

    Only rows with unresolved keys can introduce a new code or be held, so one scan finds both.
    """
    fill_calendar(warehouse, calendar)
    unresolved_df = find_unresolved_rows(warehouse, typed_df)
    # In a new warehouse every row is unresolved, so materializing them would save nothing.
    if all(warehouse.holds(dimension.stored) for dimension in DIMENSIONS):
        unresolved_df = materialize(unresolved_df)
    code_counts, n_combinations = materialize_counted(
        count_code_combinations(unresolved_df.filter("held_for != 'calendar'"))
    )
    candidates = (
        {d: distinct_variants(code_counts, d) for d in DIMENSIONS}
        if n_combinations
        else {}
    )
    update_dimensions(warehouse, candidates, calendar)
    # Every code now has a dimension member.
    return unresolved_df.filter("held_for != 'member'").withColumn(
        "held_for", F.lit("calendar")
    )
