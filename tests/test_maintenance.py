"""Tests for table merges, dimension label refreshes and scratch storage."""

from decimal import Decimal
from functools import partial
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from newsgauge.model import (
    DAILY_SUMMARY,
    EVENT_FACT,
    LOAD_ID,
    LOCATION,
    MERGED_MEMBERS,
    PRODUCTION,
    Table,
)
from newsgauge.plans import dry_runs, maintenance, production, sql, summary
from newsgauge.session import run_concurrently
from newsgauge.sources import merge_table, scratch
from newsgauge.sources.files import Folder
from newsgauge.sources.merge_table import MergeTable, mark_upserts, mark_deletes
from newsgauge.sources.warehouse import Warehouse
from tests.compare import assert_matches_sql, assert_same_rows, list_data_files
from tests.stops import stopped_at
from tests.tables import fact, frame, listing

COUNTERS = Table(PRODUCTION, "counters", ("name", "n bigint"))


@pytest.fixture
def counters(spark, tmp_path) -> MergeTable:
    table = MergeTable(
        spark, str(tmp_path), COUNTERS, ["name"], F.expr("left(name, 1)")
    )
    initial_df = spark.sql("VALUES ('a1', 1), ('a2', 2), ('b1', 3) AS start(name, n)")
    table.merge("start", lambda: mark_upserts(initial_df))
    return table


def add_to_a1_and_drop_b1(table: MergeTable):
    existing_df = table.read()
    updated_df = existing_df.filter("name = 'a1'").withColumn("n", F.col("n") + 10)
    return mark_upserts(updated_df).union(
        mark_deletes(existing_df.filter("name = 'b1'"))
    )


@pytest.mark.parametrize(
    "stop",
    [
        (Folder, "mark", lambda folder, name: name.startswith("_complete")),
        (merge_table, "replace_partitions"),
        (Folder, "mark", lambda folder, name: name.startswith("done")),
    ],
    ids=["while journalling", "before the copy", "after the copy"],
)
def test_interrupted_merge_is_applied_exactly_once(counters, stop):
    build_changes = partial(add_to_a1_and_drop_b1, counters)
    with stopped_at(*stop):
        counters.merge("_day/1", build_changes)
    counters.merge("_day/1", build_changes)
    assert not counters.merge("_day/1", build_changes)
    assert_same_rows(counters.read(), [("a1", 11), ("a2", 2)])


def test_append_ignores_uncommitted_files_from_failed_append(spark, warehouse):
    df = spark.sql("VALUES ('a1', 1L) AS new(name, n)")
    df.write.parquet(f"{warehouse.path(COUNTERS)}/_temporary/0/task_1_0001_m_000000")
    warehouse.append(COUNTERS, df)
    assert_same_rows(warehouse.read(COUNTERS), [("a1", 1)])


def test_summary_merges_each_load_once_including_late_data(spark, warehouse):
    def merge_load(load_id: str, *facts: dict) -> bool:
        extra_columns = {"cntrycd": F.lit("AAA"), LOAD_ID: F.lit(load_id)}
        facts_df = frame(spark, EVENT_FACT, facts).withColumns(extra_columns)
        return summary.merge_into_summary(warehouse, facts_df, [load_id])

    first_batch = [fact(1, 20190101, "1.5"), fact(2, 20190102, None)]
    assert merge_load("first", *first_batch)
    assert merge_load("second", fact(3, 20190101, "-0.5"), fact(4, 20190501, "2.0"))
    assert not merge_load("first", *first_batch)
    unrated_day = (20190102, 1, 0, Decimal("0.0"), "first", "first")
    assert_same_rows(
        warehouse.read(DAILY_SUMMARY).drop("cntrycd"),
        [
            (20190101, 2, 2, Decimal("1.0"), "first", "second"),
            unrated_day,
            (20190501, 1, 1, Decimal("2.0"), "second", "second"),
        ],
    )
    assert merge_load("second")
    remaining = [(20190101, 1, 1, Decimal("1.5"), "first", "first"), unrated_day]
    assert_same_rows(warehouse.read(DAILY_SUMMARY).drop("cntrycd"), remaining)


def test_deduplicate_members_recovers_from_crash_and_never_reuses_keys(
    spark, warehouse, tmp_path
):
    members = [
        {LOCATION.key: key, **listing(LOCATION, code)} for key, code in enumerate("ABA")
    ]
    warehouse.replace(LOCATION.stored, frame(spark, LOCATION.stored, members))
    rows = [(1, 0, "a"), (1, 2, "a")] * 2 + [(2, 2, "b"), (3, 1, "b"), (4, 99, "b")]
    facts = [
        fact(event_id, evntloc_key=key, load_id=load_id)
        for event_id, key, load_id in rows
    ]
    warehouse.append(EVENT_FACT, frame(spark, EVENT_FACT.plus(LOAD_ID), facts))

    with stopped_at(
        Warehouse, "supersede", lambda target, table, df: table == LOCATION.stored
    ):
        maintenance.deduplicate_members(warehouse)
    assert maintenance.deduplicate_members(warehouse) == 1
    files = list_data_files(tmp_path)
    assert (
        maintenance.deduplicate_members(warehouse) == 0
        and list_data_files(tmp_path) == files
    )

    facts_df = warehouse.read(EVENT_FACT).select("globaleventid", LOCATION.key, LOAD_ID)
    assert_same_rows(
        facts_df, [(1, 0, "a"), (1, 0, "a"), (2, 0, "b"), (3, 1, "b"), (4, 99, "b")]
    )
    assert_same_rows(warehouse.read(MERGED_MEMBERS), [("evntloc_dim", 2, 0)])
    incoming_df = frame(spark, LOCATION.staged, [listing(LOCATION, "C")])
    production.add_members(warehouse, LOCATION, incoming_df)
    keys_df = warehouse.read(LOCATION.stored).select(LOCATION.key, "cntrycd")
    assert_same_rows(keys_df, [(0, "A"), (1, "B"), (3, "C")])


def test_location_refresh_matches_sql_and_preserves_keys(spark, data_dir):
    refreshed_df = dry_runs.refresh_location_labels(spark, data_dir)
    assert_matches_sql(
        refreshed_df.drop(LOCATION.key), data_dir, sql.REFRESHED_LOCATIONS
    )
    members = refreshed_df.collect()
    assert len({row.evntloc_key for row in members} - {None}) == len(members)
    assert all(row.stored_key in (None, row.evntloc_key) for row in members)


def test_label_refresh_is_idempotent(spark, warehouse):
    existing = [
        {LOCATION.key: key, **listing(LOCATION, code)}
        for key, code in enumerate("ABCD")
    ]
    warehouse.replace(LOCATION.stored, frame(spark, LOCATION.stored, existing))
    lookup_rows = [
        *[listing(LOCATION, "A")] * 2,
        listing(LOCATION, "B", region=None),
        *(listing(LOCATION, code, cntry=name) for code in "CF" for name in "xy"),
        listing(LOCATION, "E"),
    ]

    def refresh() -> list[str]:
        countries_df = frame(spark, LOCATION.code_table, lookup_rows)
        members_df = maintenance.refresh_labels(warehouse, LOCATION, countries_df)
        return [row.status for row in members_df.orderBy(LOCATION.key).collect()]

    assert refresh() == ["unchanged", "updated", "conflict", "unlisted", "inserted"]
    after_first_refresh = warehouse.read(LOCATION.stored).collect()
    assert refresh() == ["unchanged", "unchanged", "conflict", "unlisted", "unchanged"]
    assert_same_rows(warehouse.read(LOCATION.stored), after_first_refresh)
    assert sorted(
        row.code for row in warehouse.read(LOCATION.conflicts).collect()
    ) == list("CCFF")


def test_dimension_recovers_from_interrupted_version_swap(spark, warehouse):
    def make_dimension(name: str):
        member = {LOCATION.key: 7, **listing(LOCATION, "AAA", cntry=name)}
        return frame(spark, LOCATION.stored, [member])

    warehouse.replace(LOCATION.stored, make_dimension("Old name"))
    with stopped_at(Folder, "move", lambda folder, *args: "drafts" in folder.uri):
        warehouse.supersede(LOCATION.stored, make_dimension("New name"))
    reopened = Warehouse(spark, warehouse.folder(""))
    assert_same_rows(
        reopened.read(LOCATION.stored), make_dimension("New name").collect()
    )


def test_scratch_scope_deletes_only_folders_created_inside_it(spark):
    def create_folder() -> Path:
        return Path(urlparse(scratch.scratch_folder(spark, "test")).path)

    unscoped_folder = create_folder()
    with scratch.scratch_scope():
        scoped_folders = [create_folder(), *run_concurrently(spark, [create_folder])]
        assert all(folder.exists() for folder in scoped_folders)
    assert unscoped_folder.exists() and not any(
        folder.exists() for folder in scoped_folders
    )
    assert unscoped_folder.parent == Path(urlparse(scratch.shared_root(spark)).path)


def test_iterate_with_cleanup_keeps_only_final_result(spark):
    files = []

    def step(df):
        materialized_df = scratch.materialize(df.selectExpr("id + 1 AS id"))
        files.append(Path(urlparse(materialized_df.inputFiles()[0]).path))
        return materialized_df

    assert_same_rows(scratch.iterate_with_cleanup(step, spark.range(1), 3), [(3,)])
    assert [file.exists() for file in files] == [False, False, True]


def test_shared_root_requires_checkpoint_dir_on_cluster():
    def make_fake_session(conf: dict):
        context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=conf, sparkContext=context)

    assert (
        scratch.shared_root(make_fake_session({"spark.checkpoint.dir": "hdfs:///x"}))
        == "hdfs:///x"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.shared_root(make_fake_session({}))
