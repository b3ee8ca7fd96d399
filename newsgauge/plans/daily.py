"""Load the warehouse directly from the feed tables, using the batch date as the load ID."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsgauge.model import (
    CALENDAR,
    DIMENSIONS,
    EVENT_FEED,
    LOAD_ID,
    LOADED_FILES,
    MENTION_FEED,
    WIDE_ROWS,
    Period,
)
from newsgauge.operators.columns import repartition_for_write, rename_in_order
from newsgauge.operators.dimensions import distinct_variants
from newsgauge.operators.staging import (
    filter_accepted,
    filter_rejected,
    rejection_reason,
    with_typed_columns,
)
from newsgauge.operators.wide import (
    clean_events,
    clean_mentions,
    join_labels,
    join_events_to_mentions,
)
from newsgauge.plans.production import (
    load_pending,
    release_held_rows,
    store_loads,
    find_unresolved_rows,
    update_dimensions,
    resolve_keys,
)
from newsgauge.plans.stage import rebuild_staged_star, store_wide_rows
from newsgauge.session import sized_for_sorting
from newsgauge.sources.delimited import to_delimited_line
from newsgauge.sources.scratch import materialize, materialize_counted, scratch_scope
from newsgauge.sources.tables import ByDimension, with_batch_date
from newsgauge.sources.warehouse import Warehouse


def build_star(
    warehouse: Warehouse,
    events: DataFrame,
    mentions: DataFrame,
    code_tables: ByDimension,
    calendar: Period = CALENDAR,
    strict: bool = False,
) -> None:
    """Prepare, stage and load the full feeds, persisting every layer and running all quality checks.

    Valid and invalid events are joined to their mentions in a single join. Labels are added after
    the last shuffle, in the write tasks. These tasks sort their output, so they read directly from
    that shuffle: a Parquet split of the same size would contain far more rows.
    """

    def to_wide_rows(pairs: DataFrame) -> DataFrame:
        return join_labels(repartition_for_write(pairs, LOAD_ID), code_tables)

    load_ids = [day.isoformat() for day in _collect_batch_dates(events)]
    validated_events = clean_events(events).withColumn("reason", rejection_reason())
    with sized_for_sorting(warehouse.spark):
        with scratch_scope():
            joined_df = _with_load_id(
                materialize(
                    join_events_to_mentions(validated_events, clean_mentions(mentions))
                )
            )
            line_columns = {
                "path": F.col(LOAD_ID),
                "line": to_delimited_line(WIDE_ROWS.columns),
            }
            rejected_df = to_wide_rows(filter_rejected(joined_df)).withColumns(
                line_columns
            )
            store_wide_rows(
                warehouse,
                to_wide_rows(filter_accepted(joined_df)),
                rejected_df,
                load_ids,
                strict,
            )
        rebuild_staged_star(warehouse, load_ids)
        load_pending(warehouse, calendar)


def load_incremental(
    warehouse: Warehouse,
    events: DataFrame,
    mentions: DataFrame,
    code_tables: ByDimension,
    calendar: Period = CALENDAR,
    days_per_step: int = 31,
) -> list[date]:
    """Load every batch date that has unprocessed files, and return those dates.

    Each date is reloaded from all of its files, because a new mention may match an existing event,
    and its facts are overwritten. Files are marked as loaded only afterwards, so the same job
    handles the initial load, failure recovery and late-arriving files.
    ``days_per_step`` limits how much work a failure can lose. Rows held by earlier runs are
    released first if the calendar now covers their dates.
    """
    release_held_rows(warehouse)
    file_counts = _count_rows_per_file(EVENT_FEED.name, events).union(
        _count_rows_per_file(MENTION_FEED.name, mentions)
    )
    delivered_files = materialize(file_counts)
    loaded_files = warehouse.read(LOADED_FILES)
    pending_files = with_batch_date(
        delivered_files.join(loaded_files, LOADED_FILES.columns, "left_anti")
    )
    batch_dates = _collect_batch_dates(pending_files)
    for start in range(0, len(batch_dates), days_per_step):
        step_dates = batch_dates[start : start + days_per_step]
        date_filter = "batch_date IN ({})".format(
            ", ".join(f"DATE '{day}'" for day in step_dates)
        )
        with scratch_scope():
            feeds = events.filter(date_filter), mentions.filter(date_filter)
            _load_days(warehouse, *feeds, code_tables, step_dates, calendar)
        warehouse.append(LOADED_FILES, pending_files.filter(date_filter))
    return batch_dates


def _count_rows_per_file(feed_name: str, df: DataFrame) -> DataFrame:
    """Count the rows in each feed file, so that a file that has grown is treated as new."""
    row_counts = df.groupBy("file_ts").count()
    return row_counts.selectExpr(f"'{feed_name}' AS feed", "file_ts", "count AS n_rows")


def _collect_batch_dates(df: DataFrame) -> list[date]:
    return sorted(
        row.batch_date for row in df.select("batch_date").distinct().collect()
    )


def _load_days(
    warehouse: Warehouse,
    events: DataFrame,
    mentions: DataFrame,
    code_tables: ByDimension,
    batch_dates: list[date],
    calendar: Period,
) -> None:
    """Overwrite the facts for the given batch dates.

    Label lookup, validation and parsing depend only on the event, so they run before the join.
    The much larger mention feed never carries labels, and is scanned a second time only if some
    events have to be held.
    """
    labelled_events = join_labels(
        clean_events(events).filter(rejection_reason().isNull()), code_tables
    )
    # The join key is the string ID, so keep the numeric ID in a separate column until after the join.
    typed_events = with_typed_columns(
        labelled_events.selectExpr("*", "globaleventid AS id_text")
    )
    valid_events, n_valid = materialize_counted(
        rename_in_order(
            typed_events, ["globaleventid", "id_text"], ["id_number", "globaleventid"]
        )
    )
    if n_valid:
        update_dimensions(
            warehouse,
            {d: distinct_variants(valid_events, d) for d in DIMENSIONS},
            calendar,
        )
    unlabelled_events = valid_events.drop(
        *(name for dimension in DIMENSIONS for name in dimension.labels)
    )

    def join_mentions(event_subset: DataFrame) -> DataFrame:
        pairs = join_events_to_mentions(
            event_subset, clean_mentions(mentions).drop("newsource")
        )
        return _with_load_id(pairs.withColumn("globaleventid", F.col("id_number")))

    # Materialize the few held events so Spark knows their size and can join them without a shuffle.
    held_events, n_held_events = materialize_counted(
        find_unresolved_rows(warehouse, unlabelled_events)
    )
    held_facts = join_mentions(held_events if n_held_events else held_events.limit(0))
    facts = resolve_keys(warehouse, join_mentions(unlabelled_events))
    load_ids = [day.isoformat() for day in batch_dates]
    store_loads(
        warehouse,
        repartition_for_write(facts, LOAD_ID) if len(batch_dates) > 1 else facts,
        held_facts,
        load_ids,
    )


def _with_load_id(df: DataFrame) -> DataFrame:
    return df.selectExpr("*", f"string(batch_date) AS {LOAD_ID}")
