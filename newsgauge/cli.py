"""CLI with one subcommand per load job, plus ``run`` for jobs that return a DataFrame."""

from __future__ import annotations

import json
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Sequence
from datetime import date
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from newsgauge import jobs
from newsgauge.functions.parsing import parse_day
from newsgauge.model import (
    CALENDAR,
    DIMENSIONS,
    EVENT_FACT,
    EVENT_FEED,
    HELD_FACTS,
    RAW,
    STAR_TABLES,
)
from newsgauge.plans import (
    daily,
    direct,
    maintenance,
    prepare,
    production,
    stage,
    summary,
)
from newsgauge.quality.checks import QualityError
from newsgauge.session import build_session
from newsgauge.sources.database import Database
from newsgauge.sources.landing import MissingFeedError
from newsgauge.sources.staging_files import snapshot_staging_lines
from newsgauge.sources.tables import read_code_tables, read_feeds
from newsgauge.sources.warehouse import Warehouse
from newsgauge.streaming.loads import follow_staging
from newsgauge.streaming.runtime import Pace

TABLES = {table.name: table for table in STAR_TABLES}


def _print_load_summary(warehouse: Warehouse, loads: Sequence[object]) -> None:
    print("loaded:", *loads)
    for reason, n_rows in sorted(
        warehouse.read(HELD_FACTS).groupBy("held_for").count().collect()
    ):
        print(f"held for {reason}: {n_rows} rows")


def _prepare_day(spark: SparkSession, args: Namespace) -> None:
    """Denormalize one day's raw files into wide rows in the staging folder."""
    day = args.day
    prepare.prepare_day(spark, args.landing, args.staging, day.year, day.month, day.day)


def _backfill(spark: SparkSession, args: Namespace) -> None:
    """Run prepare-day for every day of a period in a single job."""
    prepare.prepare_period(spark, args.landing, args.staging, args.period)


def _stage(spark: SparkSession, args: Namespace) -> None:
    """Load pending staging files into the staging tables, validate, and archive the files."""
    warehouse = Warehouse(spark, args.warehouse)
    print(
        "staged:",
        *stage.stage_files(warehouse, args.staging, args.archive, args.strict),
    )


def _load(spark: SparkSession, args: Namespace) -> None:
    """Merge the staging tables into the production star schema."""
    warehouse = Warehouse(spark, args.warehouse)
    _print_load_summary(
        warehouse, production.load_pending(warehouse, args.calendar, args.export)
    )


def _load_files(spark: SparkSession, args: Namespace) -> None:
    """Load pending staging files directly into the production star schema and archive them."""
    warehouse = Warehouse(spark, args.warehouse)
    released = production.release_held_rows(warehouse)
    loads = direct.load_pending_deliveries(
        warehouse, args.staging, args.archive, args.calendar
    )
    _print_load_summary(warehouse, released + loads)


def _stream_staging_files(spark: SparkSession, args: Namespace) -> None:
    """Stream staging files directly into the production star schema as they arrive."""
    warehouse = Warehouse(spark, args.warehouse)
    follow_staging(
        warehouse, args.staging, args.archive, Pace(args.every), args.calendar
    )


def _ingest(spark: SparkSession, args: Namespace) -> None:
    """Ingest a period's raw files and the code tables into the warehouse's raw layer."""
    prepare.ingest(Warehouse(spark, args.warehouse), args.landing, args.period)


def _load_incremental(spark: SparkSession, args: Namespace) -> None:
    """Load new or changed days from the raw layer into the production star schema."""
    warehouse = Warehouse(spark, args.warehouse)
    raw_dir = warehouse.folder(RAW)
    inputs = (*read_feeds(spark, raw_dir), read_code_tables(spark, raw_dir))
    _print_load_summary(
        warehouse, daily.load_incremental(warehouse, *inputs, args.calendar)
    )


def _extend_calendar(spark: SparkSession, args: Namespace) -> None:
    """Extend the calendar to cover all raw events and held rows, so the next load includes them."""
    warehouse = Warehouse(spark, args.warehouse)
    production.fill_calendar(warehouse, args.calendar)
    production.cover_dates(
        warehouse, warehouse.read(EVENT_FEED).select(parse_day().alias("date"))
    )
    production.cover_held_days(warehouse)


def _refresh_labels(spark: SparkSession, args: Namespace) -> None:
    """Refresh dimension labels from the raw layer's code tables."""
    warehouse = Warehouse(spark, args.warehouse)
    for dimension, code_table in read_code_tables(spark, warehouse.folder(RAW)).items():
        maintenance.refresh_labels(warehouse, dimension, code_table)


def _summarize(spark: SparkSession, args: Namespace) -> None:
    """Build the daily summary per country. Subsequent loads keep it up to date."""
    summary.initialize_summary(Warehouse(spark, args.warehouse))


def _deduplicate_dimensions(spark: SparkSession, args: Namespace) -> None:
    """Deduplicate dimension members by code and remove the duplicate facts they caused."""
    print(
        "members removed:",
        maintenance.deduplicate_members(Warehouse(spark, args.warehouse)),
    )


def _rebuild_events(spark: SparkSession, args: Namespace) -> None:
    """Rebuild the event-grain fact table from the mention-grain fact table."""
    warehouse = Warehouse(spark, args.warehouse)
    maintenance.rebuild_event_grain(warehouse, warehouse.read(EVENT_FACT))


def _archive_wide(spark: SparkSession, args: Namespace) -> None:
    """Overwrite a folder with denormalized raw data, as Parquet partitioned by year and month."""
    raw = Warehouse(spark, args.warehouse).folder(RAW)
    prepare.archive_by_month(
        *read_feeds(spark, raw), read_code_tables(spark, raw), args.folder
    )


def _capture_staging(spark: SparkSession, args: Namespace) -> None:
    """Snapshot pending staging lines into a table folder for dry runs and previews."""
    snapshot_staging_lines(spark, args.staging, args.folder)


def _import_star(spark: SparkSession, args: Namespace) -> None:
    """Import the fact table and four dimensions from a table folder into an empty warehouse."""
    tables = [EVENT_FACT, *(dimension.stored for dimension in DIMENSIONS)]
    Warehouse(spark, args.warehouse).import_tables(args.folder, tables)


def _export_fact(spark: SparkSession, args: Namespace) -> None:
    """Export a table (the fact table by default) as compressed text, overwriting the folder."""
    table = TABLES[args.table]
    production.export_table(
        Warehouse(spark, args.warehouse).read(table), table, args.folder
    )


def _bulk_load(spark: SparkSession, args: Namespace) -> None:
    """Append all text files under a prefix to a table. Any malformed row fails the whole load."""
    production.import_export(
        Warehouse(spark, args.warehouse), TABLES[args.table], args.prefix
    )


def _export_from_database(spark: SparkSession, args: Namespace) -> None:
    """Resolve keys for a database's staged facts and export them, overwriting the folder."""
    settings = json.loads(args.database.read_text())
    table_names = settings.pop("tables", {})
    production.export_facts_from_database(
        spark, Database(**settings), args.folder, table_names
    )


def _reset(spark: SparkSession, args: Namespace) -> None:
    """Drop and recreate all staging and production tables, deleting their data."""
    Warehouse(spark, args.warehouse).reset(args.name)


def _sql(spark: SparkSession, args: Namespace) -> None:
    """Run SQL against the tables, exposed as NAME_staging.<table> and NAME_production.<table>."""
    Warehouse(spark, args.warehouse).publish(args.name)
    _write_or_show(spark.sql(args.statement), args)


def _run(spark: SparkSession, args: Namespace) -> None:
    """Run a report, audit, model, stream or dry run on a table folder."""
    _write_or_show(args.job(spark, args.folder, **args.settings), args)


def _write_or_show(result: DataFrame, args: Namespace) -> None:
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.show, truncate=False)


def _list_jobs() -> None:
    for topic in jobs.MODULES_BY_TOPIC:
        print(f"\n{topic}")
        for name, job in jobs.get_jobs(topic).items():
            print(f"  {name:31}{job.__doc__.splitlines()[0]}")


_PERIOD = {"type": jobs.parse_period, "help": "yyyy-MM, or yyyy-MM-dd..yyyy-MM-dd"}
ARGUMENTS = {
    "day": {"type": date.fromisoformat, "help": "yyyy-MM-dd"},
    "period": _PERIOD,
    "job": {"help": "a name that the list command shows"},
    "table": {"choices": TABLES},
    "prefix": {"help": "a folder, or the start of the files' paths"},
    "folder": {},
    "settings": {"nargs": "*", "metavar": "name=value"},
    "statement": {},
    "--warehouse": {"required": True, "help": "the warehouse's root folder"},
    "--landing": {
        "required": True,
        "help": "the folder with events/, articles/ and dimensions/",
    },
    "--staging": {"required": True, "help": "the folder where wide rows wait as text"},
    "--archive": {
        "required": True,
        "help": "the folder that loaded staging files move to",
    },
    "--export": {
        "help": "a folder whose content is replaced with the new facts as text"
    },
    "--table": {"choices": TABLES, "default": EVENT_FACT.name},
    "--database": {
        "required": True,
        "type": Path,
        "help": "a JSON file with url, and optionally properties, connections, quote and tables",
    },
    "--calendar": {
        **_PERIOD,
        "default": CALENDAR,
        "help": "the days that an empty calendar gets",
    },
    "--strict": {
        "action": "store_true",
        "help": "fail on a bad line instead of setting it aside",
    },
    "--every": {
        "help": "keep running, and look for files this often, as in '15 minutes'"
    },
    "--name": {"default": "news", "help": "the warehouse's name in Spark's catalog"},
    "--output": {"help": "write the whole result to this new folder as Parquet"},
    "--show": {
        "type": int,
        "default": 50,
        "help": "without --output, print this many rows",
    },
}
COMMANDS = {
    "prepare-day": (_prepare_day, "day --landing --staging"),
    "backfill": (_backfill, "period --landing --staging"),
    "stage": (_stage, "--warehouse --staging --archive --strict"),
    "load": (_load, "--warehouse --calendar --export"),
    "load-files": (_load_files, "--warehouse --staging --archive --calendar"),
    "follow": (
        _stream_staging_files,
        "--warehouse --staging --archive --every --calendar",
    ),
    "ingest": (_ingest, "period --warehouse --landing"),
    "catch-up": (_load_incremental, "--warehouse --calendar"),
    "extend-calendar": (_extend_calendar, "--warehouse --calendar"),
    "refresh-labels": (_refresh_labels, "--warehouse"),
    "summarize": (_summarize, "--warehouse"),
    "merge-members": (_deduplicate_dimensions, "--warehouse"),
    "rebuild-events": (_rebuild_events, "--warehouse"),
    "archive-wide": (_archive_wide, "folder --warehouse"),
    "capture-staging": (_capture_staging, "folder --staging"),
    "import-star": (_import_star, "folder --warehouse"),
    "export-fact": (_export_fact, "folder --warehouse --table"),
    "bulk-load": (_bulk_load, "table prefix --warehouse"),
    "export-from-database": (_export_from_database, "folder --database"),
    "reset": (_reset, "--warehouse --name"),
    "sql": (_sql, "statement --warehouse --name --output --show"),
    "run": (_run, "job folder settings --output --show"),
}


def _parse_args(argv: Sequence[str] | None) -> Namespace:
    """Parse all arguments up front so that typos are reported before Spark starts."""
    parser = ArgumentParser(prog="newsgauge")
    commands = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, (handler, arguments) in COMMANDS.items():
        command = commands.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        command.set_defaults(handler=handler)
        for argument in arguments.split():
            command.add_argument(argument, **ARGUMENTS[argument])
    commands.add_parser("list", help="List the jobs that run can run.")
    args = parser.parse_args(argv)
    if args.command == "run":
        try:
            args.job = jobs.find_job(args.job)
            args.settings = jobs.parse_settings(args.job, args.settings)
        except (ValueError, OSError) as error:
            parser.error(str(error))
    return args


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. Return exit code 1 on a data error so that a scheduler can retry."""
    args = _parse_args(argv)
    if args.command == "list":
        _list_jobs()
        return 0
    try:
        args.handler(SparkSession.getActiveSession() or build_session(), args)
    except (QualityError, MissingFeedError, FileExistsError) as error:
        print(f"newsgauge {args.command}: {error}", file=sys.stderr)
        return 1
    return 0
