"""File-based tests for the three load jobs: raw -> staging folder -> staged star -> production."""

import re
from datetime import date

import pytest

from newsgauge.model import (
    CALENDAR,
    DATE_DIM,
    DIMENSIONS,
    EVENT_FACT,
    HELD_FACTS,
    LOAD_ID,
    LOCATION,
    PRODUCTION,
    QUARANTINE,
    STAGED_FACT,
    STAR_TABLES,
    WIDE_ROWS,
    Period,
)
from newsgauge.plans import dry_runs, previews, production, sql, stage
from newsgauge.quality.checks import QualityError
from newsgauge.reports.stability import stability_by_continent
from newsgauge.sources.warehouse import Warehouse
from tests.compare import (
    assert_matches_sql,
    assert_same_rows,
    list_data_files,
    collect_event_ids,
)
from tests.stops import stopped_at
from tests.tables import event, frame, listing, mention, staging_line, write_lines

MONDAY = "2019-02-04 23:45"
TUESDAY = "2019-02-05 00:00"
BOTH_DAYS = Period(date(2019, 2, 4), date(2019, 2, 5))


@pytest.fixture
def deliver(warehouse, tmp_path):
    """Return a function that writes files to the staging folder and stages all pending files."""

    def write_and_stage(files: dict[str, list[str]], strict: bool = False) -> list[str]:
        for name, lines in files.items():
            write_lines(tmp_path / "staging" / name, lines)
        return stage.stage_files(
            warehouse, f"{tmp_path}/staging", f"{tmp_path}/archive", strict
        )

    return write_and_stage


def file_names(loads: list[str]) -> list[str]:
    return [load_id.partition("@")[0] for load_id in loads]


def test_staging_loads_or_quarantines_every_line_then_archives(
    warehouse, deliver, tmp_path
):
    # One synthetic invalid line per error type.
    invalid_lines = {
        staging_line("2")[:30]: "malformed line",
        staging_line("3", relcd=None): "missing relcd",
        staging_line("4", day="20190230"): "invalid day",
    }
    deliver({"run.csv": [staging_line("1", actorname='"A"\tB'), *invalid_lines]})

    assert_same_rows(warehouse.read(STAGED_FACT).select("actorname"), [('"A"\tB',)])
    assert_same_rows(
        warehouse.read(QUARANTINE).select("line", "reason"), invalid_lines.items()
    )
    assert [path.name for path in list_data_files(tmp_path / "archive")] == ["run.csv"]
    assert not list_data_files(tmp_path / "staging")

    files_before = list_data_files(tmp_path)
    assert deliver({}) == []
    assert list_data_files(tmp_path) == files_before


def test_strict_staging_writes_nothing_if_any_line_is_invalid(
    warehouse, deliver, tmp_path
):
    with pytest.raises(QualityError, match="1 x invalid nummentions, as in run.csv"):
        deliver(
            {"run.csv": [staging_line("1"), staging_line("2", nummentions="UNKWN")]},
            True,
        )
    assert not warehouse.holds(WIDE_ROWS)
    assert (tmp_path / "staging/run.csv").exists()


def test_failed_quality_check_blocks_archiving_and_production_load(
    warehouse, deliver, tmp_path
):
    with pytest.raises(QualityError, match="wide_rows has no rows"):
        deliver({"run.csv": ["not a wide row"]})
    assert (tmp_path / "staging/run.csv").exists()
    assert production.load_pending(warehouse) == []
    assert not warehouse.holds(STAGED_FACT) and not warehouse.holds(EVENT_FACT)


def test_failed_dimension_check_aborts_load_before_writing_facts(warehouse, deliver):
    deliver({"run.csv": [staging_line("1")]})
    with pytest.raises(QualityError, match="date_dim has no rows"):
        production.load_pending(warehouse, Period(CALENDAR.last, CALENDAR.first))
    assert not warehouse.holds(EVENT_FACT)
    assert file_names(production.load_pending(warehouse)) == ["run.csv"]


def test_loads_accumulate_when_file_name_is_reused(warehouse, deliver, tmp_path):
    deliver({"a.csv": [staging_line("1")]})
    deliver({"b.csv": [staging_line("2")]})
    loads = production.load_pending(warehouse, export_dir=f"{tmp_path}/export")
    assert file_names(loads) == ["a.csv", "b.csv"]
    assert collect_event_ids(warehouse.read(EVENT_FACT)) == [1, 2]
    assert production.load_pending(warehouse) == []

    deliver(
        {"a.csv": [staging_line("1", day="20181231")], "c.csv": [staging_line("3")]}
    )
    production.load_pending(warehouse, export_dir=f"{tmp_path}/export")
    assert collect_event_ids(warehouse.read(EVENT_FACT)) == [1, 2, 3]
    exported = "".join(
        path.read_text() for path in list_data_files(tmp_path / "export")
    )
    assert (
        exported
        == "3\t20190205\t0\t0\t0\t0\thttps://post.example/1\tNORTH CABINET\t1.0\t3\t1\n"
    )


def test_held_facts_are_released_exactly_once_as_dimensions_arrive(
    spark, warehouse, deliver
):
    late = {"day": "20190705"}
    lines = [
        staging_line("1"),
        staging_line("2", **late),
        staging_line("3", **late, cntrycd="BBB"),
    ]
    loads = deliver({"run.csv": lines})
    members = stage.staged_members(warehouse)
    single_country_df = members[LOCATION].filter("cntrycd = 'AAA'")
    production.update_dimensions(warehouse, members | {LOCATION: single_country_df})
    assert production.load_staged(warehouse, warehouse.read(STAGED_FACT), loads) == 2
    hold_reasons_df = warehouse.read(HELD_FACTS).select("globaleventid", "held_for")
    assert_same_rows(hold_reasons_df, [(2, "calendar"), (3, "both")])

    production.cover_held_days(warehouse)
    with stopped_at(
        Warehouse, "replace_loads", lambda target, table, *args: table == HELD_FACTS
    ):
        production.release_held_rows(warehouse)
    production.release_held_rows(warehouse)
    assert collect_event_ids(warehouse.read(EVENT_FACT)) == [1, 2]

    production.add_members(warehouse, LOCATION, members[LOCATION])
    assert production.release_held_rows(warehouse) and not production.release_held_rows(
        warehouse
    )
    assert collect_event_ids(warehouse.read(EVENT_FACT)) == [
        1,
        2,
        3,
    ] and warehouse.is_empty(HELD_FACTS)


def test_add_members_is_insert_only_and_reports_label_conflicts(spark, warehouse):
    existing = [{LOCATION.key: 41, **listing(LOCATION, "AAA", cntry="Old name")}]
    warehouse.replace(LOCATION.stored, frame(spark, LOCATION.stored, existing))
    incoming = [
        listing(LOCATION, "AAA", cntry="New name"),
        listing(LOCATION, "BBB", continent=None, region="a", cntry="a"),
        listing(LOCATION, "BBB", continent="z", region="z", cntry="z"),
    ]
    for n_new in (1, 0):
        incoming_df = frame(spark, LOCATION.staged, incoming)
        assert production.add_members(warehouse, LOCATION, incoming_df) == n_new
        members_df = warehouse.read(LOCATION.stored).select(
            LOCATION.key, "cntrycd", "cntry"
        )
        assert_same_rows(members_df, [(41, "AAA", "Old name"), (42, "BBB", "z")])
        assert_same_rows(
            warehouse.read(LOCATION.conflicts), [("BBB", "|a|a"), ("BBB", "z|z|z")]
        )


def test_new_members_get_sequential_surrogate_keys_matching_preview(spark, data_dir):
    loaded_df = dry_runs.load_dimensions(spark, data_dir)
    assert_matches_sql(loaded_df.drop("member_key"), data_dir, sql.MEMBERS_AFTER_LOAD)
    members = loaded_df.collect()
    for dimension in DIMENSIONS:
        dimension_rows = [
            row for row in members if row.dimension == dimension.stored.name
        ]
        existing_rows = [row for row in dimension_rows if row.stored_key is not None]
        new_keys = sorted(
            row.member_key for row in dimension_rows if row.stored_key is None
        )
        next_key = max(row.stored_key for row in existing_rows) + 1
        assert all(row.member_key == row.stored_key for row in existing_rows)
        assert new_keys == list(range(next_key, next_key + len(new_keys)))
    inserted_rows = loaded_df.filter("stored_key IS NULL").drop("stored_key").collect()
    assert inserted_rows
    assert_same_rows(previews.planned_members(spark, data_dir), inserted_rows)


def test_calendar_is_populated_once_then_only_extended(spark, warehouse):
    assert production.fill_calendar(warehouse, BOTH_DAYS)
    assert not production.fill_calendar(warehouse, CALENDAR)
    dates_df = spark.sql(
        "VALUES (DATE '2019-02-02'), (NULL), (DATE '2019-02-07') AS wanted(date)"
    )
    for _ in range(2):
        production.cover_dates(warehouse, dates_df)
        keys = sorted(row.datekey for row in warehouse.read(DATE_DIM).collect())
        assert keys == list(range(20190202, 20190208))


def test_import_requires_empty_target_tables(warehouse, odd_dir):
    warehouse.import_tables(odd_dir, [LOCATION.stored])
    members = warehouse.read(LOCATION.stored).collect()
    with pytest.raises(FileExistsError, match="into evntloc_dim;"):
        warehouse.import_tables(
            warehouse.folder(PRODUCTION), [EVENT_FACT, LOCATION.stored]
        )
    assert members
    assert_same_rows(warehouse.read(LOCATION.stored), members)


def test_reset_empties_all_tables_and_clears_pending_loads(spark, warehouse, deliver):
    deliver({"a.csv": [staging_line("1")]})
    [load_id] = production.load_pending(warehouse)
    warehouse.publish("before_reset")
    assert spark.table("before_reset_production.event_fact").select(
        LOAD_ID
    ).first() == (load_id,)
    deliver({"b.csv": [staging_line("2")]})

    warehouse.reset("before_reset")
    row_counts_df = (
        warehouse.describe("before_reset").select("table_name", "n_rows").distinct()
    )
    assert_same_rows(row_counts_df, [(table.name, 0) for table in STAR_TABLES])
    assert len(STAR_TABLES) == 12
    assert all(warehouse.read(table).isEmpty() for table in STAR_TABLES)
    assert production.load_pending(warehouse) == []
