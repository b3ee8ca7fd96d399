"""Test that facts are loaded exactly once, regardless of how or from which job staging files arrive."""

import pytest

from newsgauge.model import DATE_DIM, EVENT_FACT, HELD_FACTS, LOCATION, QUARANTINE
from newsgauge.plans import direct, production
from newsgauge.plans.dry_runs import STORED_DIMENSIONS
from newsgauge.quality.checks import QualityError
from newsgauge.sources.delimited import read_lines
from newsgauge.sources.deliveries import compute_file_load_ids, list_pending_deliveries
from newsgauge.sources.files import Folder
from tests.compare import assert_same_rows, collect_event_ids, watching_writes
from tests.tables import (
    event,
    frame,
    mention,
    staging_line,
    make_dimension_members,
    write_input_tables,
    write_lines,
)


def test_pending_deliveries_log_hidden_files_and_skip_incomplete_folders(
    spark, tmp_path, caplog
):
    ready_files = [
        "a.csv",
        "_SUCCESS",
        ".a.csv.crc",
        "batch_date=2019-02-05/part-0.csv",
    ]
    skipped_files = [
        "_late.csv",
        "batch_date=2019-02-06/.part.csv",
        "micro_batch=7/_temporary/part.csv",
    ]
    for name in [*ready_files, *skipped_files]:
        write_lines(tmp_path / name, ["line"])
    assert list_pending_deliveries(Folder(spark, str(tmp_path))) == [
        "a.csv",
        "batch_date=2019-02-05",
    ]
    assert caplog.messages[-1].endswith(
        "not loaded: _late.csv, batch_date=2019-02-06/.part.csv"
    )


def test_file_load_id_depends_on_line_order_but_not_partitioning(
    spark, settings, tmp_path
):
    def compute_load_id(lines: list[str]) -> str:
        write_lines(tmp_path / "run.csv", lines)
        return compute_file_load_ids(read_lines(spark, str(tmp_path)))["run.csv"]

    lines = [f"line {number}" for number in range(500)]
    single_partition_id = compute_load_id(lines)
    write_lines(tmp_path / "other.csv", lines[:80])
    settings("spark.sql.files.maxPartitionBytes", "1000")
    settings("spark.sql.files.openCostInBytes", "1")
    assert (
        compute_load_id(lines)
        == single_partition_id
        != compute_load_id([lines[1], lines[0], *lines[2:]])
    )


@pytest.fixture
def deliver(warehouse, tmp_path):
    """Return a function that writes a staging file and loads it directly into the star schema."""

    def write_and_load(lines: list[str]) -> None:
        write_lines(tmp_path / "staging/part-1.csv", lines)
        direct.load_pending_deliveries(
            warehouse, f"{tmp_path}/staging", f"{tmp_path}/archive"
        )

    return write_and_load


@pytest.fixture
def known_codes(warehouse, tmp_path) -> None:
    warehouse.import_tables(
        write_input_tables(tmp_path / "star", **make_dimension_members()),
        STORED_DIMENSIONS,
    )


def test_known_codes_load_with_two_scans_and_no_merge(
    deliver, known_codes, warehouse, monkeypatch
):
    merge_calls, input_files_per_write = [], []
    monkeypatch.setattr(
        production, "add_members", lambda *args: merge_calls.append(args)
    )
    with watching_writes(
        lambda df: input_files_per_write.append(" ".join(df.inputFiles()))
    ):
        deliver([staging_line("1"), staging_line("2", day="20200101")])
    assert (
        sum("wide_rows" in files for files in input_files_per_write) == 2
        and not merge_calls
    )
    assert [
        collect_event_ids(warehouse.read(table)) for table in (EVENT_FACT, HELD_FACTS)
    ] == [[1], [2]]


def test_dimension_gate_is_enforced_for_known_codes(
    spark, deliver, known_codes, warehouse
):
    warehouse.append(
        LOCATION.stored, frame(spark, LOCATION.stored, [{LOCATION.key: 9}])
    )
    with pytest.raises(QualityError, match="dimension gate"):
        deliver([staging_line("1")])


@pytest.mark.parametrize("start", ["warehouse", "known_codes"])
def test_inserts_members_for_new_codes_and_holds_only_rows_outside_calendar(
    request, deliver, warehouse, start
):
    request.getfixturevalue(start)
    # These malformed lines are synthetic test data.
    malformed_lines = [
        "",
        "too\tshort",
        staging_line(None),
        staging_line("9", cntrycd=None),
    ]
    deliver(malformed_lines)
    assert not warehouse.holds(DATE_DIM)

    out_of_range_lines = [
        staging_line("3", day="20200101"),
        staging_line("4", day="20200101", cntrycd="YYY"),
    ]
    deliver(
        [
            staging_line("1"),
            staging_line("2", cntrycd="XXX", evntname=None),
            *out_of_range_lines,
            *malformed_lines,
        ]
        * 2
    )
    assert collect_event_ids(warehouse.read(EVENT_FACT)) == [1, 1, 2, 2]
    held_df = warehouse.read(HELD_FACTS).select("globaleventid", "held_for")
    assert_same_rows(held_df, [(3, "calendar"), (4, "calendar")] * 2)
    assert (
        warehouse.read(LOCATION.stored).filter("cntrycd IN ('XXX', 'YYY')").count() == 2
    )
    assert warehouse.read(QUARANTINE).count() == 3 * len(malformed_lines)
