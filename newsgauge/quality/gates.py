"""Data quality gates between load steps, and full validation of the stored star schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsgauge.functions.dates import key_in_period
from newsgauge.model import (
    CALENDAR,
    CODES,
    DATE_DIM,
    DIMENSIONS,
    EVENT_FACT,
    KEYS,
    RATING,
    STAGED_FACT,
    WIDE_ROWS,
    Period,
)
from newsgauge.operators.calendar import build_calendar
from newsgauge.operators.columns import union_all
from newsgauge.operators.dimensions import filter_new_codes, distinct_variants
from newsgauge.operators.joins import lookup_join
from newsgauge.operators.staging import rejection_reason
from newsgauge.quality.checks import (
    ROW_COUNT,
    check_table,
    enforce_checks,
    not_null_checks,
)
from newsgauge.sources.delimited import split_lines
from newsgauge.sources.scratch import materialize
from newsgauge.sources.staging_files import read_landed_staging_lines
from newsgauge.sources.star import read_calendar_period
from newsgauge.sources.tables import (
    ByDimension,
    read_if_present,
    read_members,
    read_table,
)

# Non-nullable columns for the first gate, and for each table in the second gate.
WIDE_GATE_KEYS = CODES
STAGED_GATE_KEYS = {
    **{d.staged: d.code for d in DIMENSIONS},
    STAGED_FACT: "globaleventid",
}


def check_dimensions(members: ByDimension, calendar: DataFrame) -> DataFrame:
    """Check that all five dimension tables are non-empty and have no null codes or date keys."""
    checks = [
        check_table(d.stored.name, dim_df, not_null_checks(d.code))
        for d, dim_df in members.items()
    ]
    return union_all(
        [*checks, check_table(DATE_DIM.name, calendar, not_null_checks("datekey"))]
    )


def check_star_schema(
    facts: DataFrame, members: ByDimension, calendar: Period
) -> DataFrame:
    """Check for empty tables, null or duplicate codes, dangling foreign keys and null measures."""
    checks = []
    for dimension, dim_df in members.items():
        code_counts_df = dim_df.groupBy(F.col(dimension.code).alias("code")).count()
        violation_exprs = {
            "null_code": "sum(count) FILTER (WHERE code IS NULL)",
            "repeated_code": "count_if(code IS NOT NULL AND count > 1)",
        }
        checks.append(
            check_table(
                dimension.stored.name, code_counts_df, violation_exprs, "sum(count)"
            )
        )
        dim_keys_df = dim_df.selectExpr(dimension.key, f"true AS has_{dimension.key}")
        facts = lookup_join(facts, dim_keys_df, dimension.key, "left")

    facts = facts.withColumn("has_date_key", key_in_period("date_key", calendar))
    required_columns = ("globaleventid", RATING, "num_mentions", "evnt_cnt")
    violation_exprs = {
        **{
            f"null_{column}": expr
            for column, expr in not_null_checks(*required_columns).items()
        },
        **{
            f"dangling_{key}": f"count_if(has_{key} IS NOT TRUE)"
            for key in (*KEYS, "date_key")
        },
    }
    return union_all([*checks, check_table(EVENT_FACT.name, facts, violation_exprs)])


def _read_landed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the columns to validate from well-formed staging lines, adding a ``loadable`` flag."""
    parsed_df = split_lines(
        read_landed_staging_lines(spark, data_dir), WIDE_ROWS.columns
    )
    checked_columns = [
        "globaleventid",
        *(column for d in DIMENSIONS for column in d.columns),
    ]
    is_loadable = rejection_reason().isNull().alias("loadable")
    return materialize(
        parsed_df.filter("well_formed").select(*checked_columns, is_loadable)
    )


def _staging_gates(wide: DataFrame) -> list[DataFrame]:
    """Build the checks for the first two gates: each table is non-empty and has no null keys."""
    staged_dfs = {
        **{d.staged: distinct_variants(wide, d) for d in DIMENSIONS},
        STAGED_FACT: wide,
    }
    staged_checks = (
        check_table(t.name, staged_dfs[t], not_null_checks(key))
        for t, key in STAGED_GATE_KEYS.items()
    )
    return [
        check_table(WIDE_ROWS.name, wide, not_null_checks(*WIDE_GATE_KEYS)),
        union_all(staged_checks),
    ]


def _union_numbered_gates(gates: list[DataFrame]) -> DataFrame:
    return union_all(
        checks.selectExpr(f"{n} AS gate", "*") for n, checks in enumerate(gates, 1)
    )


def stage_quality_gates(
    spark: SparkSession, data_dir: str, enforcing: bool = False
) -> DataFrame:
    """Run both staging gates on the landed staging lines without quarantining invalid rows.

    Both gates are reported even if the first fails. If ``enforcing`` is set, raise a single error
    covering the failures of both.
    """
    checks = _union_numbered_gates(_staging_gates(_read_landed_rows(spark, data_dir)))
    if enforcing:
        enforce_checks(checks, "staging gates")
    return checks.withColumn(
        "gate_passed", F.expr("bool_and(passed) OVER (PARTITION BY gate)")
    )


def _load_checks(
    spark: SparkSession, data_dir: str, quarantining: bool = True
) -> DataFrame:
    """Run the checks for all three gates as a dry run of loading the landed staging lines.

    The third gate checks the dimensions including the codes the load would insert. It uses the
    stored date dimension, or a generated one if that is empty.
    """
    landed_df = _read_landed_rows(spark, data_dir)
    valid_df = landed_df.filter("loadable")
    members = {}
    for dimension in DIMENSIONS:
        existing_codes_df = read_if_present(spark, data_dir, dimension.stored).select(
            dimension.code
        )
        new_codes_df = filter_new_codes(
            valid_df.select(dimension.code).distinct(), existing_codes_df, dimension
        )
        members[dimension] = existing_codes_df.union(new_codes_df)
    calendar = read_if_present(spark, data_dir, DATE_DIM)
    if calendar.isEmpty():
        calendar = build_calendar(spark, CALENDAR)
    staging_checks = _staging_gates(valid_df if quarantining else landed_df)
    return _union_numbered_gates([*staging_checks, check_dimensions(members, calendar)])


def load_key_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the fourteen null-key checks, including rows that a load would quarantine.

    This gives the actual number of null keys in the landed staging lines and stored dimensions.
    """
    return _load_checks(spark, data_dir, quarantining=False).filter(
        f"check_name != '{ROW_COUNT}'"
    )


def load_row_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the eleven non-empty table checks that a load of the landed staging lines must pass."""
    return _load_checks(spark, data_dir).filter(f"check_name = '{ROW_COUNT}'")


def load_gate_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each gate passes on the landed staging lines and whether an earlier gate blocks it."""
    preceding_window_sql = (
        "OVER (ORDER BY gate ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    )
    return (
        _load_checks(spark, data_dir)
        .groupBy("gate")
        .agg(F.expr("count(*) AS n_checks"), F.expr("count_if(NOT passed) AS n_failed"))
        .withColumn("passed", F.expr("n_failed = 0"))
        .withColumn(
            "blocked", F.expr(f"coalesce(sum(n_failed) {preceding_window_sql}, 0) > 0")
        )
    )


def star_quality_gates(
    spark: SparkSession, star_dir: str, enforcing: bool = False
) -> DataFrame:
    """Validate the stored star schema. If ``enforcing`` is set, raise one error listing any failures."""
    facts = read_table(spark, star_dir, EVENT_FACT)
    checks = check_star_schema(
        facts, read_members(spark, star_dir), read_calendar_period(spark, star_dir)
    )
    if enforcing:
        enforce_checks(checks, "star check")
    return checks
