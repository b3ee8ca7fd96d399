"""Test data quality check enforcement and user-defined expectations."""

from contextlib import nullcontext

import pytest

from newsgauge.model import CODES, DATE_DIM, DIMENSIONS, LOCATION, PRODUCTION
from newsgauge.plans import production, stage
from newsgauge.quality import gates
from newsgauge.quality.checks import (
    QualityError,
    check_table,
    enforce_checks,
    not_null_checks,
)
from newsgauge.quality.expectations import (
    Expectation,
    feed_expectations,
    run_expectations,
)
from newsgauge.quality.feed_audits import feed_column_profile
from newsgauge.quality.late_mentions import late_mention_loss
from newsgauge.sources.staging_files import snapshot_staging_lines
from tests.compare import assert_same_rows, get_physical_plan
from tests.tables import (
    append_rows,
    event,
    fact,
    frame,
    mention,
    staging_line,
    make_dimension_members,
    write_input_tables,
    write_lines,
)


def test_quality_error_lists_all_value_failures_before_empty_tables(spark):
    df = spark.sql("VALUES (NULL, NULL, 1), (NULL, 2, 3) AS sample(a, b, c)")
    checks_df = check_table("empty", df.limit(0), not_null_checks("a")).union(
        check_table("sample", df, not_null_checks("a", "b", "c"))
    )
    with pytest.raises(QualityError) as exc_info:
        enforce_checks(checks_df, "gate")
    failures = "sample.a counts 2; sample.b counts 1; empty has no rows"
    assert str(exc_info.value) == f"gate failed: {failures}"


def test_enforced_staging_gates_report_failures_from_both_gates(spark, tmp_path):
    line = {"path": "staging/run.csv", "line": staging_line(None, relcd=None)}
    input_dir = write_input_tables(tmp_path, landed_lines=[line])
    failures = ["evntcat_stgdim.relcd", "staged_fact.globaleventid", "wide_rows.relcd"]
    with pytest.raises(
        QualityError, match="; ".join(f"{check} counts 1" for check in failures)
    ):
        gates.stage_quality_gates(spark, input_dir, enforcing=True)


def test_every_null_key_check_can_fail(spark, tmp_path):
    line = {
        "path": "staging/run.csv",
        "line": staging_line(None, **dict.fromkeys(CODES)),
    }
    null_code_dims = {
        dimension.stored.name: [{dimension.key: 0}] for dimension in DIMENSIONS
    }
    append_rows(tmp_path, DATE_DIM, [{}])
    checks_df = gates.load_key_checks(
        spark, write_input_tables(tmp_path, landed_lines=[line], **null_code_dims)
    )
    assert_same_rows(checks_df.select("actual", "passed"), [(1, False)] * 14)


@pytest.mark.parametrize(
    ("stored", "passes"),
    [
        ({}, True),
        ({LOCATION.stored: make_dimension_members()[LOCATION.stored.name]}, True),
        ({LOCATION.stored: [{LOCATION.key: 0}]}, False),
        ({DATE_DIM: [{}]}, False),
    ],
    ids=["empty", "sound", "null code", "null date key"],
)
def test_gate_verdicts_match_actual_load_outcome(
    spark, warehouse, tmp_path, stored, passes
):
    for table, rows in stored.items():
        warehouse.append(table, frame(spark, table, rows))
    write_lines(tmp_path / "staging/run.csv", [staging_line()])
    snapshot_staging_lines(spark, f"{tmp_path}/staging", warehouse.folder(PRODUCTION))
    verdicts_df = gates.load_gate_verdicts(spark, warehouse.folder(PRODUCTION))
    assert_same_rows(
        verdicts_df.select("gate", "passed"), [(1, True), (2, True), (3, passes)]
    )

    stage.stage_files(warehouse, f"{tmp_path}/staging", f"{tmp_path}/archive")
    with (
        nullcontext() if passes else pytest.raises(QualityError, match="dimension gate")
    ):
        production.load_pending(warehouse)


def test_failed_gate_blocks_downstream_gates(spark, tmp_path):
    input_dir = write_input_tables(tmp_path, **make_dimension_members())
    assert gates.load_row_checks(spark, input_dir).filter("NOT passed").count() == 6
    verdicts_df = gates.load_gate_verdicts(spark, input_dir)
    assert_same_rows(
        verdicts_df.select("gate", "passed", "blocked"),
        [(1, False, False), (2, False, True), (3, True, True)],
    )


def test_enforced_star_schema_gates_pass_valid_data_and_report_all_violations(
    spark, tmp_path
):
    input_dir = write_input_tables(
        tmp_path, event_fact=[fact()], **make_dimension_members()
    )
    assert gates.star_quality_gates(spark, input_dir, enforcing=True).count() == 22

    write_input_tables(tmp_path, event_fact=[fact(2, 20190230, None, actor_key=99)])
    with pytest.raises(
        QualityError, match="dangling_actor_key.*dangling_date_key.*null_goldstein"
    ):
        gates.star_quality_gates(spark, input_dir, enforcing=True)


def test_expectations_compare_the_first_cell_of_any_query(spark):
    tables = {"numbers": spark.range(120)}
    expectations = [
        Expectation("largest", "SELECT id, 0 FROM numbers ORDER BY id DESC;", 119),
        Expectation(
            "braces", "SELECT count_if(id RLIKE '^[0-9]{3}$') FROM numbers -- three", 20
        ),
        Expectation(
            "nested", "WITH few AS (FROM numbers LIMIT 2) SELECT count(*) FROM few", 2
        ),
        Expectation("text", "SELECT 'yes'", "yes"),
        Expectation("fraction", "SELECT 0.5"),
        Expectation("no rows", "SELECT id FROM numbers WHERE id < 0"),
    ]
    assert_same_rows(
        run_expectations(spark, expectations, tables, shown_as="string").drop(
            "expected"
        ),
        [
            ("largest", "119", True),
            ("braces", "20", True),
            ("nested", "2", True),
            ("text", "yes", True),
            ("fraction", "0.5", False),
            ("no rows", None, False),
        ],
    )
    with pytest.raises(
        QualityError, match="fraction is 0.5, expected 0; no rows is None"
    ):
        run_expectations(spark, expectations, tables, "string", enforcing=True)
    assert not spark.catalog.tableExists("numbers")


def test_empty_feeds_produce_all_check_and_profile_rows(spark, tmp_path):
    input_dir = write_input_tables(tmp_path)
    assert [row.actual for row in feed_expectations(spark, input_dir).collect()] == [
        0
    ] * 10
    profile_df = feed_column_profile(spark, input_dir).drop("table_name", "column_name")
    assert_same_rows(profile_df, [(0, 0, 0, None, 0, None, 0)] * 40)


def test_late_mention_loss_does_not_broadcast_events(spark, tmp_path):
    mentions = [
        mention("1"),
        mention("1"),
        mention("1", "2019-02-07 09:00"),
        mention("2"),
    ]
    input_dir = write_input_tables(
        tmp_path, event_feed=[event("1")], mention_feed=mentions
    )
    loss_df = late_mention_loss(spark, input_dir).drop("batch_date")
    assert_same_rows(
        loss_df, [("same_day", None, 2, 1), ("late", 2, 1, 1), ("orphan", None, 1, 1)]
    )
    assert "Broadcast" not in get_physical_plan(loss_df)
