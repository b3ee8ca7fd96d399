"""Dry runs that execute a job against a directory of tables and return the job's output.

Jobs write to a scratch warehouse, so the input directory is never modified. Use them to preview
a load on a snapshot of the real warehouse before running it there.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from datetime import date
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsgauge.functions.dates import date_key
from newsgauge.functions.parsing import parse_day
from newsgauge.model import (
    CALENDAR,
    CODES,
    DAILY_SUMMARY,
    DATE_DIM,
    DIMENSIONS,
    EVENT_FACT,
    EVENT_FEED,
    EVENT_GRAIN_FACT,
    HELD_FACTS,
    LANDED_LINES,
    LOAD_ID,
    LOCATION,
    MERGED_MEMBERS,
    PRODUCTION,
    STAGED_FACT,
    STAGING,
    WIDE_ROWS,
    Period,
    Table,
)
from newsgauge.operators.calendar import get_date_bounds
from newsgauge.operators.columns import union_all
from newsgauge.operators.dimensions import (
    keys_to_codes,
    to_member_listing,
    to_variant_listing,
)
from newsgauge.operators.joins import lookup_join, skew_join
from newsgauge.plans import (
    daily,
    maintenance,
    prepare,
    previews,
    production,
    stage,
    summary,
)
from newsgauge.reports.stability import stability_by_continent
from newsgauge.session import run_concurrently
from newsgauge.sources.delimited import read_text, write_text
from newsgauge.sources.scratch import materialize, scratch_folder
from newsgauge.sources.staging_files import (
    read_landed_staging_lines,
    read_days,
    read_staged_rows,
)
from newsgauge.sources.star import read_calendar_period, read_facts_in_period
from newsgauge.sources.tables import read_code_tables, read_feed, read_feeds, read_table
from newsgauge.sources.warehouse import IMPORTED_LOAD_ID, Warehouse

# Dry runs treat all landed staging lines as a single load with this ID.
LANDED_LOAD_ID = "landed"

STORED_DIMENSIONS = tuple(dimension.stored for dimension in DIMENSIONS)


def _with_landed_load_id(df: DataFrame) -> DataFrame:
    return df.withColumn(LOAD_ID, F.lit(LANDED_LOAD_ID))


def _build_scratch_warehouse(
    spark: SparkSession,
    data_dir: str,
    tables: tuple[Table, ...],
    *jobs: Callable[[Warehouse], object],
) -> Warehouse:
    """Create a scratch warehouse, importing ``tables`` and running independent ``jobs`` concurrently."""
    warehouse = Warehouse.scratch(spark)
    import_job = partial(warehouse.import_tables, data_dir, tables)
    run_concurrently(spark, [import_job, *(partial(job, warehouse) for job in jobs)])
    return warehouse


def _stage_members(warehouse: Warehouse, data_dir: str) -> None:
    stage.stage_members(warehouse, read_staged_rows(warehouse.spark, data_dir))


def backfill_staging(
    spark: SparkSession,
    data_dir: str,
    first: date = date(2019, 1, 1),
    last: date = date(2019, 1, 14),
) -> DataFrame:
    """Return the wide rows the daily job would have staged for each batch date in a range."""
    period = Period(first, last)
    staging_dir = scratch_folder(spark, "staging")
    feeds = read_feeds(spark, data_dir, period)
    prepare.prepare_feeds(
        *feeds, read_code_tables(spark, data_dir), staging_dir, period
    )
    return read_days(spark, staging_dir)


def backfill_everything(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the event feed's full range of batch dates and return the staged wide rows."""
    period = (
        get_date_bounds(read_feed(spark, data_dir, EVENT_FEED), "batch_date")
        or CALENDAR
    )
    return backfill_staging(spark, data_dir, period.first, period.last)


def clean_staging_text(
    spark: SparkSession, data_dir: str, staging_dir: str | None = None
) -> DataFrame:
    """Append the valid landed lines to a staging folder in two batches and return its contents."""
    staging_dir = staging_dir or scratch_folder(spark, "staging")
    wide_rows = materialize(
        read_staged_rows(spark, data_dir).selectExpr(*WIDE_ROWS.columns)
    )
    for run in range(2):
        write_text(
            wide_rows.filter(f"pmod(hash(globaleventid), 2) = {run}"), staging_dir
        )
    return read_text(spark, staging_dir, WIDE_ROWS)


def archived_wide_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all of the feeds' wide rows to a monthly Parquet archive and read them back."""
    feeds = read_feeds(spark, data_dir)
    archive_dir = scratch_folder(spark, "archive")
    return prepare.archive_by_month(
        *feeds, read_code_tables(spark, data_dir), archive_dir
    )


def archive_wide_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows, events and articles in each year/month partition of the wide row archive."""
    return (
        archived_wide_rows(spark, data_dir)
        .groupBy("year", "month")
        .agg(
            F.count("*").alias("n_rows"),
            F.count_distinct("globaleventid").alias("n_events"),
            F.count_distinct("evntname").alias("n_articles"),
        )
    )


def bulk_load_wide_rows(
    spark: SparkSession,
    data_dir: str,
    prefix: str = "staging/",
    table: Table = WIDE_ROWS,
    strict: bool = False,
) -> DataFrame:
    """Bulk load the landed lines under ``prefix`` into an empty table and return its contents."""
    warehouse = Warehouse.scratch(spark)
    lines = read_table(spark, data_dir, LANDED_LINES)
    stage.bulk_load(warehouse, table, lines, prefix, LANDED_LOAD_ID, strict)
    return warehouse.read(table).drop(LOAD_ID)


def replace_staged_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the staged fact table from the landed staging lines and return its contents."""
    warehouse = Warehouse.scratch(spark)
    warehouse.replace(
        STAGED_FACT, _with_landed_load_id(previews.staged_fact(spark, data_dir))
    )
    return warehouse.read(STAGED_FACT).drop(LOAD_ID)


def stage_dimension_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the four staged dimensions. ``n_variants`` > 1 marks a code with conflicting labels."""
    warehouse = Warehouse.scratch(spark)
    _stage_members(warehouse, data_dir)
    return union_all(
        to_variant_listing(members, dimension).selectExpr(
            f"'{dimension.staged.name}' AS dimension", "*"
        )
        for dimension, members in stage.staged_members(warehouse).items()
    )


def load_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge in the staged codes and return all members. ``stored_key`` is null for new members."""
    staging_job = partial(_stage_members, data_dir=data_dir)
    warehouse = _build_scratch_warehouse(
        spark, data_dir, STORED_DIMENSIONS, staging_job
    )
    production.update_dimensions(warehouse, stage.staged_members(warehouse))
    listings = []
    for dimension, members in warehouse.members().items():
        existing_members = read_table(spark, data_dir, dimension.stored)
        stored_keys = existing_members.selectExpr(
            dimension.key, f"{dimension.key} AS stored_key"
        )
        joined_df = members.join(stored_keys, dimension.key, "left")
        member_key = F.col(dimension.key).alias("member_key")
        listings.append(
            to_member_listing(joined_df, dimension, "stored_key", member_key)
        )
    return union_all(listings)


def load_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load staged rows via the text export without adding members, and return the new facts."""
    staged_facts = _with_landed_load_id(previews.staged_fact(spark, data_dir))
    warehouse = _build_scratch_warehouse(
        spark,
        data_dir,
        (EVENT_FACT, *STORED_DIMENSIONS),
        lambda target: target.replace(STAGED_FACT, staged_facts),
        lambda target: production.fill_calendar(
            target, read_calendar_period(spark, data_dir)
        ),
    )
    keyed_facts = production.resolve_keys(warehouse, warehouse.read(STAGED_FACT))
    production.store_facts(
        warehouse, keyed_facts, [LANDED_LOAD_ID], warehouse.folder("export")
    )
    return warehouse.read(EVENT_FACT, [LANDED_LOAD_ID]).drop(LOAD_ID)


def export_keyed_facts(
    spark: SparkSession, data_dir: str, export_dir: str | None = None
) -> DataFrame:
    """Overwrite an export folder with the keyed staged rows and return its contents."""
    export_dir = export_dir or scratch_folder(spark, "export")
    production.export_table(
        previews.keyed_facts(spark, data_dir), EVENT_FACT, export_dir
    )
    return read_text(spark, export_dir, EVENT_FACT)


def append_keyed_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the keyed staged rows to the fact table and return row counts per load and date."""
    warehouse = _build_scratch_warehouse(spark, data_dir, (EVENT_FACT,))
    warehouse.append(
        EVENT_FACT, _with_landed_load_id(previews.keyed_facts(spark, data_dir))
    )
    return (
        warehouse.read(EVENT_FACT)
        .groupBy(LOAD_ID, "date_key")
        .agg(F.count("*").alias("n_rows"))
    )


def load_production(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full production load and return the new facts with surrogate keys mapped to codes."""
    lines = _with_landed_load_id(read_landed_staging_lines(spark, data_dir))
    staging_job = partial(stage.stage_lines, lines=lines, loads=[LANDED_LOAD_ID])
    warehouse = _build_scratch_warehouse(
        spark, data_dir, (EVENT_FACT, *STORED_DIMENSIONS), staging_job
    )
    load_ids = production.load_pending(warehouse, read_calendar_period(spark, data_dir))
    new_facts = warehouse.read(EVENT_FACT, load_ids).drop(LOAD_ID)
    return keys_to_codes(new_facts, warehouse.members())


def feeds_to_stability_report(
    spark: SparkSession,
    data_dir: str,
    year: int = 2019,
    month: int = 2,
    strict: bool = False,
) -> DataFrame:
    """Build a new star schema from the raw feeds and return the stability report for one month."""
    warehouse = Warehouse.scratch(spark)
    feeds = read_feeds(spark, data_dir)
    daily.build_star(
        warehouse, *feeds, read_code_tables(spark, data_dir), strict=strict
    )
    return stability_by_continent(spark, warehouse.folder(PRODUCTION), year, month)


@contextmanager
def _temporary_catalog_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique warehouse name and drop its catalog databases on exit."""
    name = f"dry_run_{uuid4().hex}"
    try:
        yield name
    finally:
        for layer in (STAGING, PRODUCTION):
            spark.sql(f"DROP DATABASE IF EXISTS {name}_{layer} CASCADE")


def reset_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reset a populated warehouse and return the columns and row counts of its twelve tables."""
    warehouse = _build_scratch_warehouse(
        spark, data_dir, (EVENT_FACT, *STORED_DIMENSIONS)
    )
    with _temporary_catalog_name(spark) as name:
        warehouse.reset(name)
        return materialize(warehouse.describe(name))


def adopt_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import a star schema into a new warehouse and return its twelve tables' columns and row counts."""
    warehouse = Warehouse.scratch(spark)
    with _temporary_catalog_name(spark) as name:
        warehouse.reset(name)
        warehouse.import_tables(data_dir, (EVENT_FACT, *STORED_DIMENSIONS))
        warehouse.publish(name)
        return materialize(warehouse.describe(name))


def fill_empty_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import just the fact table, run an initial load and report which empty tables it populated."""
    warehouse = _build_scratch_warehouse(spark, data_dir, (EVENT_FACT,))
    facts = _with_landed_load_id(previews.keyed_facts(spark, data_dir))
    was_populated = {
        DATE_DIM: production.fill_calendar(warehouse, CALENDAR),
        EVENT_FACT: warehouse.append_if_empty(EVENT_FACT, facts),
    }
    return union_all(
        warehouse.read(table).selectExpr(
            f"'{table.name}' AS table_name",
            f"{was_empty} AS filled",
            "count(*) AS n_rows",
        )
        for table, was_empty in was_populated.items()
    )


def extend_calendar(
    spark: SparkSession, data_dir: str, first_range: Period = CALENDAR
) -> DataFrame:
    """Return the date dimension extended to all valid event dates. ``is_new`` marks added dates."""
    warehouse = Warehouse.scratch(spark)
    production.fill_calendar(warehouse, first_range)
    event_dates = read_table(spark, data_dir, EVENT_FEED).select(
        parse_day().alias("date")
    )
    production.cover_dates(warehouse, event_dates)
    is_new = ~F.col("date").between(first_range.first, first_range.last)
    return warehouse.read(DATE_DIM).withColumn("is_new", is_new)


def event_grain_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and return the event-grain fact table from the stored mention-grain facts."""
    warehouse = Warehouse.scratch(spark)
    maintenance.rebuild_event_grain(warehouse, read_table(spark, data_dir, EVENT_FACT))
    return warehouse.read(EVENT_GRAIN_FACT)


def refresh_location_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh location members from the country code table and return them with their fact counts."""
    warehouse = _build_scratch_warehouse(spark, data_dir, (LOCATION.stored,))
    countries = read_table(spark, data_dir, LOCATION.code_table)
    statuses = maintenance.refresh_labels(warehouse, LOCATION, countries)
    fact_counts = read_table(spark, data_dir, EVENT_FACT).groupBy(LOCATION.key).count()
    return (
        warehouse.read(LOCATION.stored)
        .join(statuses.select(LOCATION.key, "status"), LOCATION.key)
        .join(fact_counts, LOCATION.key, "left")
        .selectExpr(
            LOCATION.code,
            f"if(status = 'inserted', NULL, {LOCATION.key}) AS stored_key",
            LOCATION.key,
            *LOCATION.labels,
            "status",
            "if(status = 'inserted', 0, coalesce(count, 0)) AS n_facts",
        )
    )


def merge_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert staged rows into the stored facts' daily summary and return it with each row's status."""
    warehouse = Warehouse.scratch(spark)
    period = read_calendar_period(spark, data_dir)
    stored_facts = read_facts_in_period(spark, data_dir, period, "cntrycd")
    summary.merge_into_summary(
        warehouse,
        stored_facts.withColumn(LOAD_ID, F.lit(IMPORTED_LOAD_ID)),
        [IMPORTED_LOAD_ID],
    )
    staged_facts = (
        previews.staged_fact(spark, data_dir)
        .filter(F.col("event_date").between(period.first, period.last))
        .withColumn("date_key", date_key("event_date"))
    )
    summary.merge_into_summary(
        warehouse, _with_landed_load_id(staged_facts), [LANDED_LOAD_ID]
    )
    status = F.expr(f"""CASE WHEN first_load = '{LANDED_LOAD_ID}' THEN 'inserted'
                 WHEN last_load = '{LANDED_LOAD_ID}' THEN 'updated'
                 ELSE 'kept' END""")
    merged_summary = warehouse.read(DAILY_SUMMARY)
    return merged_summary.withColumn("status", status).drop("first_load", "last_load")


def recover_held_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the facts held by one load and recovered by the next, with the reason each was held.

    Between the loads, missing codes are added to the dimensions and missing dates to the calendar.
    """
    staged_facts = _with_landed_load_id(previews.staged_fact(spark, data_dir))
    warehouse = _build_scratch_warehouse(
        spark,
        data_dir,
        (EVENT_FACT, *STORED_DIMENSIONS),
        partial(_stage_members, data_dir=data_dir),
        lambda target: target.replace(STAGED_FACT, staged_facts),
        lambda target: production.fill_calendar(
            target, read_calendar_period(spark, data_dir)
        ),
    )
    production.load_staged(warehouse, warehouse.read(STAGED_FACT), [LANDED_LOAD_ID])
    held_facts = warehouse.read(HELD_FACTS).withColumn(
        "date_key", date_key("event_date")
    )
    hold_reasons = materialize(
        held_facts.select("date_key", *CODES, "held_for").distinct()
    )

    staged_members = stage.staged_members(warehouse).items()
    jobs = [
        partial(production.add_members, warehouse, *members)
        for members in staged_members
    ]
    run_concurrently(spark, [*jobs, partial(production.cover_held_days, warehouse)])
    recovered_facts = warehouse.read(
        EVENT_FACT, production.release_held_rows(warehouse)
    ).drop(LOAD_ID)
    facts = keys_to_codes(recovered_facts, warehouse.members())
    return skew_join(facts, hold_reasons, ["date_key", *CODES]).select(
        *facts.columns, "held_for"
    )


def restore_star_from_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the star schema to text, restore it and return the facts with their dimension labels."""
    warehouse = Warehouse.scratch(spark)
    exports_dir = scratch_folder(spark, "exports")

    def export_and_restore(table: Table) -> None:
        prefix = f"{exports_dir}/{table.name}"
        production.export_table(read_table(spark, data_dir, table), table, prefix)
        production.import_export(warehouse, table, prefix)

    run_concurrently(
        spark,
        [partial(export_and_restore, t) for t in (EVENT_FACT, *STORED_DIMENSIONS)],
    )
    label_columns = ("actdesc", "evntdesc", "cntry", "reldesc")
    facts = warehouse.read(EVENT_FACT)
    for label_column, (dimension, members) in zip(
        label_columns, warehouse.members().items()
    ):
        facts = lookup_join(
            facts, members.select(dimension.key, label_column), dimension.key, "left"
        )
    return facts.select(*EVENT_FACT.columns, *label_columns)


def merge_duplicate_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate members by code and return each distinct fact with row counts before and after."""
    warehouse = _build_scratch_warehouse(
        spark, data_dir, (EVENT_FACT, *STORED_DIMENSIONS)
    )
    maintenance.deduplicate_members(warehouse)
    original_facts = read_table(spark, data_dir, EVENT_FACT)
    remapped_facts = maintenance.with_surviving_keys(
        original_facts, warehouse.read(MERGED_MEMBERS)
    )
    return (
        remapped_facts.selectExpr(*EVENT_FACT.columns, "false AS repaired")
        .union(warehouse.read(EVENT_FACT).selectExpr(*EVENT_FACT.columns, "true"))
        .groupBy(*EVENT_FACT.columns)
        .agg(
            F.expr("count_if(NOT repaired) AS n_before"),
            F.expr("count_if(repaired) AS n_after"),
        )
    )
