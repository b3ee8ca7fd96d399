"""Data quality checks, reported as rows of ``(table_name, check_name, actual, passed)``.

All checks on a table run in a single pass. Evaluating checks never raises; ``enforce_checks`` does.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

ROW_COUNT = "rows"


class QualityError(ValueError):
    """Raised when data fails a check that downstream steps depend on."""


def not_null_checks(*columns: str) -> dict[str, str]:
    """Return a not-null check for each column, keyed by column name."""
    return {column: f"count_if({column} IS NULL)" for column in columns}


def check_table(
    table_name: str,
    df: DataFrame,
    violation_exprs: Mapping[str, str],
    row_count: str = "count(*)",
) -> DataFrame:
    """Check that a table is not empty and that each SQL aggregate in ``violation_exprs`` is 0."""
    count_exprs = {**violation_exprs, ROW_COUNT: row_count}
    entries = ", ".join(
        f"'{name}', coalesce({expr}, 0L)" for name, expr in count_exprs.items()
    )
    return df.selectExpr(f"explode(map({entries})) AS (check_name, actual)").selectExpr(
        f"'{table_name}' AS table_name",
        "check_name",
        "actual",
        f"if(check_name = '{ROW_COUNT}', actual > 0, actual = 0) AS passed",
    )


class ObservedChecks:
    """The ``check_table`` checks, collected as observed metrics while ``rows`` is written."""

    def __init__(
        self, table_name: str, df: DataFrame, violation_exprs: Mapping[str, str]
    ):
        self._table_name = table_name
        self._observation = Observation()
        count_exprs = {**violation_exprs, ROW_COUNT: "count(*)"}
        metrics = (F.expr(expr).alias(name) for name, expr in count_exprs.items())
        self.rows = df.observe(self._observation, *metrics)

    def failures(self) -> list[tuple[str, str, int]]:
        counts = self._observation.get.items()
        return [
            (self._table_name, name, n)
            for name, n in counts
            if bool(n) != (name == ROW_COUNT)
        ]


def enforce_checks(checks: DataFrame, gate: str) -> None:
    """Raise one error listing every failed check: invalid values first, then empty tables."""
    _raise_on_failures(
        checks.filter("NOT passed")
        .select("table_name", "check_name", "actual")
        .collect(),
        gate,
    )


def enforce_observed_checks(
    observed_checks: Iterable[ObservedChecks], gate: str
) -> None:
    """Raise on failed observed checks, like ``enforce_checks``. Call after the rows are written."""
    _raise_on_failures(
        [failure for checks in observed_checks for failure in checks.failures()], gate
    )


def _raise_on_failures(failures: Iterable[tuple[str, str, int]], gate: str) -> None:
    messages = [
        (
            f"{table} has no rows"
            if check == ROW_COUNT
            else f"{table}.{check} counts {actual}"
        )
        for table, check, actual in sorted(
            failures, key=lambda failure: (failure[1] == ROW_COUNT, *failure)
        )
    ]
    if messages:
        raise QualityError(f"{gate} failed: {'; '.join(messages)}")
