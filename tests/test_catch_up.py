"""Test incremental daily loads from the feed tables, including restarts and late-arriving files."""

from datetime import date

import pytest

from newsgauge.model import (
    DAILY_SUMMARY,
    EVENT_FACT,
    HELD_FACTS,
    LOAD_ID,
    LOADED_FILES,
    LOCATION,
    QUARANTINE,
    WIDE_ROWS,
)
from newsgauge.operators.dimensions import keys_to_codes
from newsgauge.plans import daily, production, summary
from newsgauge.quality.checks import QualityError
from newsgauge.session import SORTING_TASK_BYTES, TASK_SIZE_CONF_KEYS
from newsgauge.sources.tables import read_code_tables, read_feeds
from newsgauge.sources.warehouse import Warehouse
from tests.compare import (
    assert_same_rows,
    list_data_files,
    collect_event_ids,
    get_physical_plan,
    watching_writes,
)
from tests.stops import stopped_at
from tests.tables import make_code_tables, event, mention, write_input_tables

MONDAY = date(2019, 2, 4)
TUESDAY = date(2019, 2, 5)
ALL_FACTS = [
    (1, "CCC", "2019-02-04"),
    (2, "AAA", "2019-02-05"),
    (2, "AAA", "2019-02-05"),
]


@pytest.fixture
def inputs(spark, tmp_path):
    """Write two days of feeds; return a function that appends extra rows and reads all inputs."""
    folder = write_input_tables(
        tmp_path / "feeds",
        event_feed=[
            event("01", f"{MONDAY} 10:00", cntrycd="CCC"),
            event("2", f"{TUESDAY} 10:00"),
            event("3", f"{TUESDAY} 10:00", nummentions=None),
        ],
        mention_feed=[
            *(mention(event_id, f"{MONDAY} 11:00") for event_id in ("01", "1", "9")),
            *(
                mention(event_id, f"{TUESDAY} 11:00")
                for event_id in ("2", "2", "3", "01")
            ),
        ],
        **make_code_tables(),
    )

    def append_and_read(**extra_rows):
        write_input_tables(tmp_path / "feeds", **extra_rows)
        return *read_feeds(spark, folder), read_code_tables(spark, folder)

    return append_and_read


def read_stored_facts(warehouse):
    facts_df = keys_to_codes(warehouse.read(EVENT_FACT), warehouse.members())
    assert facts_df.count() == warehouse.read(EVENT_FACT).count()
    return facts_df.select("globaleventid", "cntrycd", LOAD_ID)


@pytest.mark.parametrize(
    ("write", "table"),
    [
        ("append", LOCATION.stored),
        ("replace_loads", EVENT_FACT),
        ("append", LOADED_FILES),
    ],
    ids=["before members", "before facts", "before the record"],
)
def test_restart_reprocesses_only_incomplete_day(warehouse, inputs, write, table):
    def is_second_day_write(target_warehouse, target_table, *args) -> bool:
        return target_table == table and target_warehouse.holds(LOADED_FILES)

    with stopped_at(Warehouse, write, is_second_day_write):
        daily.load_incremental(warehouse, *inputs(), days_per_step=1)
    assert daily.load_incremental(warehouse, *inputs()) == [TUESDAY]

    assert_same_rows(read_stored_facts(warehouse), ALL_FACTS)
    countries_df = warehouse.read(LOCATION.stored).select("cntrycd", LOCATION.key)
    assert_same_rows(countries_df, [("CCC", 0), ("AAA", 1)])


def test_late_file_fully_reloads_only_affected_day(warehouse, inputs, tmp_path):
    def list_partition_files(day: date) -> set:
        return {p for p in list_data_files(tmp_path) if f"{LOAD_ID}={day}" in p.parts}

    assert daily.load_incremental(warehouse, *inputs()) == [MONDAY, TUESDAY]
    files_before = list_partition_files(MONDAY), list_partition_files(TUESDAY)
    assert daily.load_incremental(warehouse, *inputs()) == []
    assert (list_partition_files(MONDAY), list_partition_files(TUESDAY)) == files_before

    late_inputs = inputs(event_feed=[event("9", f"{MONDAY} 23:45", cntrycd="BBB")])
    assert daily.load_incremental(warehouse, *late_inputs) == [MONDAY]
    assert list_partition_files(TUESDAY) == files_before[1] != set()
    assert_same_rows(
        read_stored_facts(warehouse), [*ALL_FACTS, (9, "BBB", "2019-02-04")]
    )


def test_full_build_quarantines_invalid_rows_and_matches_incremental_load(
    warehouse, inputs
):
    with pytest.raises(QualityError, match="invalid nummentions"):
        daily.build_star(warehouse, *inputs(), strict=True)
    assert not warehouse.holds(WIDE_ROWS)

    daily.build_star(warehouse, *inputs())
    assert_same_rows(read_stored_facts(warehouse), ALL_FACTS)
    [quarantined_row] = warehouse.read(QUARANTINE).collect()
    assert quarantined_row.line.startswith("UNKWN\tAAA\tGOV\t010\t3\t20190205\t02\t")

    daily.load_incremental(warehouse, *inputs())
    assert_same_rows(read_stored_facts(warehouse), ALL_FACTS)


def test_full_build_joins_mentions_in_single_write(warehouse, inputs, settings):
    settings("spark.sql.autoBroadcastJoinThreshold", "-1")
    input_files_per_write = []
    with watching_writes(
        lambda df: input_files_per_write.append(" ".join(df.inputFiles()))
    ):
        daily.build_star(warehouse, *inputs())
    assert sum("mention_feed" in files for files in input_files_per_write) == 1
    assert sum("wide_rows" in files for files in input_files_per_write) == 2


def test_full_build_rebalances_wide_rows_but_not_first_write(warehouse, inputs):
    written_dfs = []
    with watching_writes(written_dfs.append):
        daily.build_star(warehouse, *inputs())
    [wide_plan] = [
        get_physical_plan(df)
        for df in written_dfs
        if set(WIDE_ROWS.columns) <= {*df.columns}
    ]
    assert "REBALANCE" in wide_plan and "REBALANCE" not in get_physical_plan(
        written_dfs[0]
    )


def test_full_build_temporarily_caps_task_sizes(warehouse, inputs, settings):
    def get_task_sizes() -> tuple[str, ...]:
        return tuple(map(warehouse.spark.conf.get, TASK_SIZE_CONF_KEYS))

    for conf_key, size in zip(TASK_SIZE_CONF_KEYS, ("1g", "1m")):
        settings(conf_key, size)
    sizes_during_writes = set()
    with stopped_at(production, "refresh_summary"):
        with watching_writes(lambda _: sizes_during_writes.add(get_task_sizes())):
            daily.build_star(warehouse, *inputs())
    assert sizes_during_writes == {
        (str(SORTING_TASK_BYTES), "1m")
    } and get_task_sizes() == ("1g", "1m")


def test_full_build_fans_out_duplicates_and_drops_null_ids_and_unmatched_codes(
    warehouse, inputs
):
    events = [
        event("7"),
        event("8", day=None),
        event("8", day=None, actcd="???"),
        event(None),
    ]
    mentions = [mention("7", evntname=None), mention("8"), mention(None)]
    daily.build_star(
        warehouse, *inputs(event_feed=events * 2, mention_feed=mentions * 2)
    )
    assert_same_rows(
        read_stored_facts(warehouse), ALL_FACTS + [(7, "AAA", "2019-02-05")] * 4
    )
    reason_counts_df = warehouse.read(QUARANTINE).groupBy("reason").count()
    assert_same_rows(reason_counts_df, [("invalid day", 4), ("invalid nummentions", 1)])


def test_day_outside_calendar_is_held_released_and_reloaded_without_duplicates(
    warehouse, inputs
):
    july_ts = "2019-07-05 10:00"
    inputs_with_july = inputs(
        event_feed=[event("7", july_ts)], mention_feed=[mention("7", july_ts)]
    )
    daily.load_incremental(warehouse, *inputs_with_july)
    assert collect_event_ids(warehouse.read(HELD_FACTS)) == [7]

    production.cover_held_days(warehouse)
    assert daily.load_incremental(warehouse, *inputs()) == []
    assert collect_event_ids(warehouse.read(EVENT_FACT)) == [1, 2, 2, 7]

    daily.load_incremental(
        warehouse, *inputs(mention_feed=[mention("7", "2019-07-05 23:00")])
    )
    assert collect_event_ids(warehouse.read(EVENT_FACT)) == [1, 2, 2, 7, 7]


def test_summary_stays_in_sync_after_reload_and_reset(warehouse, inputs):
    def read_totals():
        return warehouse.read(DAILY_SUMMARY).select("date_key", "cntrycd", "n_rows")

    daily.load_incremental(warehouse, *inputs())
    summary.initialize_summary(warehouse)
    daily.load_incremental(
        warehouse, *inputs(mention_feed=[mention("2", f"{TUESDAY} 23:00")])
    )
    assert_same_rows(read_totals(), [(20190204, "CCC", 1), (20190205, "AAA", 3)])

    warehouse.reset("summarised")
    assert read_totals().isEmpty()
    daily.load_incremental(warehouse, *inputs())
    assert_same_rows(read_totals(), [(20190204, "CCC", 1), (20190205, "AAA", 3)])
