"""Read and write the staging folder, which stores wide rows as quoted TSV until they are loaded."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsgauge.model import LANDED_LINES, WIDE_ROWS, Period
from newsgauge.operators.columns import repartition_for_write
from newsgauge.operators.staging import filter_accepted, validate_lines
from newsgauge.sources.delimited import (
    QUOTED_TSV_OPTIONS,
    read_lines,
    read_text,
    rows_per_file,
)
from newsgauge.sources.files import Folder
from newsgauge.sources.tables import (
    create_empty_df,
    read_table,
    replace_partitions,
    table_path,
)

# Path prefix of staging files in ``landed_lines``.
LANDED_PREFIX = "staging/"

# A task writes one file per day in its input. Above this many days, the files become too small.
MAX_DAYS_PER_TASK = 16

DATED_WIDE_ROWS = WIDE_ROWS.plus("batch_date date")


def repartition_by_day(df: DataFrame, sizing_df: DataFrame) -> DataFrame:
    """Repartition by ``batch_date``, salting large days into buckets of about one file each.

    Adaptive query execution alone cannot split the output of a single map task. Row counts per day
    come from ``sizing_df``, which should be a plain scan.
    """
    limit = rows_per_file(df.sparkSession)
    large_days = (
        sizing_df.groupBy("batch_date")
        .count()
        .filter(f"count > {limit}")
        .dropna()
        .collect()
    )
    if not large_days:
        return repartition_for_write(df, "batch_date")
    bucket_counts_sql = ", ".join(
        f"DATE '{day}', {math.ceil(n_rows / limit)}" for day, n_rows in large_days
    )
    n_buckets = F.expr(f"nvl(try_element_at(map({bucket_counts_sql}), batch_date), 1)")
    salted_df = df.withColumn("lot", F.pmod(F.xxhash64(*df.columns), n_buckets))
    return repartition_for_write(salted_df, "batch_date", spread=["lot"]).drop("lot")


def maybe_repartition_by_day(
    pairs_df: DataFrame, n_days: int, sizing_df: DataFrame
) -> DataFrame:
    """Apply ``repartition_by_day`` before a write if there are enough days to justify a shuffle."""
    return (
        repartition_by_day(pairs_df, sizing_df)
        if n_days > MAX_DAYS_PER_TASK
        else pairs_df
    )


def write_days(wide_df: DataFrame, staging_dir: str, period: Period) -> None:
    """Write a period's wide rows to staging, overwriting only that period's daily partitions."""
    days = [day.isoformat() for day in period.days()]
    df = wide_df.selectExpr(*DATED_WIDE_ROWS.columns)
    options = {
        **QUOTED_TSV_OPTIONS,
        "maxRecordsPerFile": str(rows_per_file(wide_df.sparkSession)),
    }
    replace_partitions(df, staging_dir, ["batch_date"], days, "csv", **options)


def read_days(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Losslessly read back the wide rows this library staged, including ``batch_date``."""
    if not Folder(spark, staging_dir).exists():
        return create_empty_df(spark, DATED_WIDE_ROWS)
    df = read_text(spark, staging_dir, DATED_WIDE_ROWS, keep_empty=True)
    return df.selectExpr(*DATED_WIDE_ROWS.columns)


def snapshot_staging_lines(
    spark: SparkSession, staging_dir: str, data_dir: str
) -> None:
    """Overwrite ``landed_lines`` in ``data_dir`` with the lines currently in the staging folder."""
    lines = read_lines(spark, staging_dir).selectExpr(
        f"'{LANDED_PREFIX}' || path AS path", "line"
    )
    lines.write.mode("overwrite").parquet(table_path(data_dir, LANDED_LINES))


def read_landed_staging_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the staging files' ``(path, line)`` rows from ``landed_lines`` in ``data_dir``."""
    lines = read_table(spark, data_dir, LANDED_LINES).filter(
        f"path LIKE '{LANDED_PREFIX}%'"
    )
    return lines.selectExpr(f"substr(path, {len(LANDED_PREFIX) + 1}) AS path", "line")


def read_staged_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the landed staging lines that pass validation, parsed into wide rows."""
    return filter_accepted(validate_lines(read_landed_staging_lines(spark, data_dir)))
