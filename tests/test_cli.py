"""Test the CLI end to end, from raw files to reports."""

from datetime import date
from decimal import Decimal

import pytest

from newsgauge import jobs
from newsgauge.cli import main
from newsgauge.model import Period
from newsgauge.plans import previews
from newsgauge.reports.stability import stability_by_continent
from tests.compare import assert_same_rows
from tests.tables import event, write_landing_files, mention

FEBRUARY_BY_CONTINENT = """
SELECT continent, round(avg(goldstein_scale), 2) AS rating, count(evnt_cnt) AS n
FROM cli_production.event_fact JOIN cli_production.evntloc_dim USING (evntloc_key)
JOIN cli_production.date_dim ON date_key = datekey
WHERE calendaryear = 2019 AND calendarmonth = 2 GROUP BY continent
"""
EXPECTED = [("continent AAA", Decimal("-1.00"), 3)]


@pytest.fixture
def run(spark, tmp_path):
    """Return a CLI runner that expands each extra argument to ``--<name>=<tmp_path>/<name>``."""
    events = [event("1"), event("2", goldsteinscale="-5.0"), event("3", day="20181230")]
    write_landing_files(tmp_path / "landing", events, map(mention, "1123"))

    def run_command(argv: list[str], *dir_options: str) -> int:
        return main([*argv, *(f"--{name}={tmp_path / name}" for name in dir_options)])

    return run_command


def test_prepare_stage_and_load_produce_queryable_tables(spark, run, tmp_path, capsys):
    assert run(["prepare-day", "2019-02-05"], "landing", "staging") == 0
    assert run(["capture-staging", f"{tmp_path}/trial"], "staging") == 0
    assert previews.staged_fact(spark, f"{tmp_path}/trial").count() == 4
    assert run(["stage"], "warehouse", "staging", "archive") == 0
    assert run(["load"], "warehouse") == 0
    assert "held for calendar: 1 rows" in capsys.readouterr().out
    assert run(["sql", FEBRUARY_BY_CONTINENT, "--name=cli"], "warehouse", "output") == 0
    assert_same_rows(spark.read.parquet(f"{tmp_path}/output"), EXPECTED)

    for table in ("event_fact", "evntloc_dim"):
        export_dir = f"{tmp_path}/exports/{table}"
        assert run(["export-fact", export_dir, f"--table={table}"], "warehouse") == 0
        assert (
            run(
                [
                    "bulk-load",
                    table,
                    f"{export_dir}/part-",
                    f"--warehouse={tmp_path}/copy",
                ]
            )
            == 0
        )
    assert_same_rows(
        stability_by_continent(spark, f"{tmp_path}/copy/production"), EXPECTED
    )


def test_ingested_feeds_can_be_loaded_audited_and_reported_on(
    spark, run, tmp_path, capsys
):
    assert run(["ingest", "2019-02"], "warehouse", "landing") == 0
    assert run(["extend-calendar"], "warehouse") == 0
    assert run(["catch-up"], "warehouse") == 0
    assert run(["run", "load_reconciliation", f"{tmp_path}/warehouse/raw"]) == 0
    stdout = capsys.readouterr().out
    assert "loaded: 2019-02-05" in stdout and "|2019-02-05|3       |4 " in stdout

    report_argv = ["run", "stability_by_continent", f"{tmp_path}/warehouse/production"]
    assert run([*report_argv, "year=2018", "month=12"], "output") == 0
    december_df = spark.read.parquet(f"{tmp_path}/output")
    assert_same_rows(december_df, [("continent AAA", Decimal("1.00"), 1)])

    assert run(["summarize"], "warehouse") == 0
    assert run(["merge-members"], "warehouse") == 0
    assert run(["load-files"], "warehouse", "staging", "archive") == 0
    assert run(["rebuild-events"], "warehouse") == 0
    assert run(["archive-wide", f"{tmp_path}/months"], "warehouse") == 0
    for folder, n_rows in {
        "warehouse/production/daily_summary.parquet": 2,
        "warehouse/production/event_grain_fact.parquet": 3,
        "months/year=2019/month=02": 4,
    }.items():
        assert spark.read.parquet(f"{tmp_path}/{folder}").count() == n_rows


def test_missing_feed_prints_error_and_exits_nonzero(run, capsys):
    assert run(["prepare-day", "2019-02-06"], "landing", "staging") == 1
    assert "no file from 2019-02-06" in capsys.readouterr().err


def test_custom_expectations_load_from_file_and_fail_run_when_enforced(
    run, odd_dir, tmp_path, capsys
):
    checks_path = tmp_path / "checks.json"
    checks_path.write_text(
        '[{"name": "quiet", "sql": "SELECT sign(count(*)) FROM event_feed"}]'
    )
    argv = ["run", "feed_expectations", odd_dir, f"expectations={checks_path}"]
    assert run(argv) == 0
    assert run([*argv, "enforcing=true"]) == 1
    assert "quiet is 1, expected 0" in capsys.readouterr().err


def test_unknown_job_exits_with_usage_error(capsys):
    with pytest.raises(SystemExit, match="2"):
        main(["run", "stability_by_planet", "anywhere"])
    assert "no job named 'stability_by_planet'" in capsys.readouterr().err


def test_list_prints_jobs_with_descriptions(capsys):
    assert main(["list"]) == 0
    assert "stability_by_continent         The main report" in capsys.readouterr().out


def test_parse_settings_infers_types_from_defaults():
    forecast_job = jobs.find_job("forecast_country_stability")
    raw_settings = ["train_before=2019-03-01", "period=2019-01-01..2019-03-31"]
    assert jobs.parse_settings(forecast_job, raw_settings) == {
        "train_before": date(2019, 3, 1),
        "period": Period(date(2019, 1, 1), date(2019, 3, 31)),
    }
    with pytest.raises(ValueError, match="only: train_before, period"):
        jobs.parse_settings(forecast_job, ["horizon=3"])
