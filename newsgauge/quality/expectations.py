"""User-defined SQL data quality checks, each compared with an expected value."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsgauge.functions.parsing import RATING_PATTERN, full_match_sql
from newsgauge.model import CONTROL, EVENT_FACT, EVENT_FEED, MENTION_FEED, Table
from newsgauge.operators.columns import union_all
from newsgauge.quality.checks import QualityError
from newsgauge.sources.tables import create_empty_df, read_table


@dataclass(frozen=True)
class Expectation:
    """A SQL query whose first value should equal ``expected``. An empty result counts as null."""

    name: str
    sql: str
    expected: object = 0


def read_expectations(path: str) -> list[Expectation]:
    """Read expectations from a local JSON file: a list of ``{"name", "sql", "expected"}`` objects."""
    return [
        Expectation(**entry)
        for entry in json.loads(Path(path).read_text(encoding="utf-8"))
    ]


def _expect_no_rows(name: str, table: str, condition: str) -> Expectation:
    return Expectation(name, f"SELECT count(*) FROM {table} WHERE {condition}")


_PARSEABLE_RATING = full_match_sql("goldsteinscale", RATING_PATTERN)

FEED_EXPECTATIONS = (
    _expect_no_rows("event_id_null", "event_feed", "globaleventid IS NULL"),
    Expectation(
        "event_id_repeated",
        "SELECT count(globaleventid) - count(DISTINCT globaleventid) FROM event_feed",
    ),
    _expect_no_rows(
        "rating_unreadable", "event_feed", f"({_PARSEABLE_RATING}) IS NOT TRUE"
    ),
    _expect_no_rows(
        "rating_out_of_range",
        "event_feed",
        f"{_PARSEABLE_RATING} AND abs(try_cast(goldsteinscale AS decimal(3,1))) > 10",
    ),
    _expect_no_rows("month_mismatch", "event_feed", "month != left(day, 6)"),
    _expect_no_rows(
        "quadclass_invalid",
        "event_feed",
        "(quadclass IN ('1', '2', '3', '4')) IS NOT TRUE",
    ),
    _expect_no_rows(
        "isrootevent_invalid", "event_feed", "isrootevent NOT IN ('0', '1')"
    ),
    _expect_no_rows("mention_id_null", "mention_feed", "globaleventid IS NULL"),
    _expect_no_rows("mention_type_null", "mention_feed", "tbrmved3 IS NULL"),
    Expectation(
        "mention_orphan",
        """
        SELECT coalesce(sum(n), 0)
        FROM (SELECT globaleventid, count(globaleventid) AS n FROM mention_feed GROUP BY 1)
        LEFT JOIN (SELECT DISTINCT globaleventid AS known FROM event_feed) ON globaleventid = known
        WHERE known IS NULL
        """,
    ),
)

FACT_EXPECTATIONS = (
    _expect_no_rows("rating_out_of_range", "event_fact", "abs(goldstein_scale) > 10"),
    _expect_no_rows("mention_count_negative", "event_fact", "num_mentions < 0"),
    Expectation(
        "largest_row_weight", "SELECT max(evnt_cnt) FROM event_fact", expected=1
    ),
    Expectation(
        "event_on_several_days",
        """
        SELECT count(*)
        FROM (SELECT 1 FROM event_fact GROUP BY globaleventid HAVING min(date_key) < max(date_key))
        """,
    ),
)


def run_expectations(
    spark: SparkSession,
    expectations: Sequence[Expectation],
    tables: Mapping[str, DataFrame] | None = None,
    shown_as: str = "bigint",
    enforcing: bool = False,
) -> DataFrame:
    """Return one row per expectation: ``check_name``, ``actual``, ``expected`` and ``passed``.

    Queries can reference ``tables`` by name, as well as the session catalog. Values are compared
    in their original types and then cast to ``shown_as``. If ``enforcing`` is set, run every check
    and then raise a single ``QualityError`` listing any failures.
    """
    tables = tables or {}
    ctes = ", ".join(f"{name} AS (SELECT * FROM {{{name}}})" for name in tables)

    def evaluate_expectation(expectation: Expectation) -> DataFrame:
        sql = expectation.sql.strip().rstrip(";")
        if tables:
            sql = f"WITH {ctes} ({sql.replace('{', '{{').replace('}', '}}')}\n)"
        first_row_df = spark.sql(sql, **tables).limit(1)
        renamed_df = first_row_df.toDF(
            *(f"cell_{i}" for i in range(len(first_row_df.columns)))
        )
        actual = F.first("cell_0")
        expected = F.lit(expectation.expected)
        return renamed_df.select(
            F.lit(expectation.name).alias("check_name"),
            actual.try_cast(shown_as).alias("actual"),
            expected.try_cast(shown_as).alias("expected"),
            actual.eqNullSafe(expected).alias("passed"),
        )

    fields = (
        "check_name",
        f"actual {shown_as}",
        f"expected {shown_as}",
        "passed boolean",
    )
    empty_df = create_empty_df(spark, Table(CONTROL, "expectations", fields))
    results_df = union_all([empty_df, *map(evaluate_expectation, expectations)])
    if enforcing:
        failures = sorted(
            f"{row.check_name} is {row.actual}, expected {row.expected}"
            for row in results_df.filter("NOT passed").collect()
        )
        if failures:
            raise QualityError(f"expectations failed: {'; '.join(failures)}")
    return results_df


def feed_expectations(
    spark: SparkSession,
    data_dir: str,
    expectations: Sequence[Expectation] = FEED_EXPECTATIONS,
    enforcing: bool = False,
) -> DataFrame:
    """Run SQL checks on ``event_feed`` and ``mention_feed``, defaulting to the built-in checks."""
    feeds = {
        feed.name: read_table(spark, data_dir, feed)
        for feed in (EVENT_FEED, MENTION_FEED)
    }
    return run_expectations(spark, expectations, feeds, enforcing=enforcing)


def fact_expectations(
    spark: SparkSession,
    star_dir: str,
    expectations: Sequence[Expectation] = FACT_EXPECTATIONS,
    enforcing: bool = False,
) -> DataFrame:
    """Run SQL checks on ``event_fact``, defaulting to the built-in checks."""
    tables = {EVENT_FACT.name: read_table(spark, star_dir, EVENT_FACT)}
    return run_expectations(spark, expectations, tables, enforcing=enforcing)
