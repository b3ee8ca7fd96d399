"""Helpers for comparing Spark and DuckDB results over the same table folder."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import DataFrame, DataFrameWriter

DUCKDB_TO_SPARK_TYPES = {
    "VARCHAR": "string",
    "INTEGER": "int",
    "TIMESTAMP": "timestamp_ntz",
}


def connect(folder: str):
    """Open a DuckDB connection with a view for each table in the folder."""
    connection = duckdb.connect()
    for path in Path(folder).glob("*.parquet"):
        files = f"{path}/**/*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}', hive_partitioning = false)"
        )
    return connection


def query(folder: str, sql: str) -> list[tuple]:
    return connect(folder).sql(sql).fetchall()


def _sort_key(row: tuple) -> tuple:
    non_floats = tuple(repr(value) for value in row if not isinstance(value, float))
    return non_floats, tuple(value for value in row if isinstance(value, float))


def _values_equal(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence], expected: Iterable[Sequence]
) -> None:
    """Assert rows match in any order, including duplicates. Floats use 1e-9 relative tolerance."""
    actual = actual.collect() if isinstance(actual, DataFrame) else actual
    counts = Counter(map(tuple, actual))
    counts.subtract(map(tuple, expected))
    extra, missing = (
        sorted(diff.elements(), key=_sort_key) for diff in (+counts, -counts)
    )
    for left, right in zip(extra, missing):
        assert len(left) == len(right) and all(
            map(_values_equal, left, right)
        ), f"{left} != {right}"
    assert len(extra) == len(
        missing
    ), f"unexpected {extra[-3:]}, missing {missing[-3:]}"


def assert_matches_sql(result: DataFrame, folder: str, sql: str) -> None:
    """Assert that the result matches the DuckDB query's column names, column types and rows."""
    connection = connect(folder)
    duckdb_schema = connection.sql(f"DESCRIBE {sql}").fetchall()
    expected_dtypes = [
        (name, DUCKDB_TO_SPARK_TYPES.get(dtype, dtype.lower()))
        for name, dtype, *_ in duckdb_schema
    ]
    assert result.dtypes == expected_dtypes, f"{result.dtypes} != {expected_dtypes}"
    assert_same_rows(result, connection.sql(sql).fetchall())


def get_physical_plan(df: DataFrame) -> str:
    sql_utils = df.sparkSession._jvm.PythonSQLUtils
    return sql_utils.explainString(df._jdf.queryExecution(), "formatted")


@contextmanager
def watching_writes(watch: Callable[[DataFrame], object]) -> Iterator[None]:
    """Call ``watch`` with each DataFrame that is about to be written."""
    original_init = DataFrameWriter.__init__

    def patched_init(writer: DataFrameWriter, df: DataFrame) -> None:
        watch(df)
        original_init(writer, df)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "__init__", patched_init)
        yield


def collect_event_ids(df: DataFrame) -> list:
    return sorted(row.globaleventid for row in df.select("globaleventid").collect())


def list_data_files(folder: Path) -> set[Path]:
    """List non-hidden files recursively. Spark generates new file names on every write."""
    files = (path for path in folder.rglob("*") if path.is_file())
    return {path for path in files if not path.name.startswith((".", "_"))}
