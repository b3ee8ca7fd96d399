"""Intermediate results in the shared folder that ``spark.checkpoint.dir`` names.

A written table survives the loss of any executor, cuts the lineage of iterative jobs, and gives
the optimizer a true size to plan the next join with.
"""

from __future__ import annotations

import re
import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from newsgauge.sources.files import TemporaryFolder

_scoped_folders: ContextVar[list[TemporaryFolder]] = ContextVar("scratch_folders")


def shared_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, falling back to a temporary one only in local mode."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    local_folder = TemporaryFolder(spark, f"file:{tempfile.gettempdir()}", "newsgauge")
    sc.setCheckpointDir(local_folder.uri)
    return sc.getCheckpointDir()


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create an empty shared folder, deleted when its ``scratch_scope`` or the application ends."""
    folder = TemporaryFolder(spark, shared_root(spark), f"newsgauge-{purpose}")
    _scoped_folders.get([]).append(folder)
    return folder.uri


@contextmanager
def scratch_scope() -> Iterator[list[TemporaryFolder]]:
    """Delete the block's scratch folders on exit, so they don't accumulate in long-running jobs.

    Remove a folder from the yielded list to keep it after the block exits.
    """
    folders: list[TemporaryFolder] = []
    token = _scoped_folders.set(folders)
    try:
        yield folders
    finally:
        _scoped_folders.reset(token)
        for folder in folders:
            folder.release()


def iterate_with_cleanup(
    step: Callable[[DataFrame], DataFrame], rows: DataFrame, n_iterations: int
) -> DataFrame:
    """Repeat a step that materializes its result, keeping only the latest scratch folders."""
    latest_folders: list[TemporaryFolder] = []
    for _ in range(n_iterations):
        with scratch_scope() as scope_folders:
            rows = step(rows)
            scope_folders[:], latest_folders = latest_folders, scope_folders[:]
    _scoped_folders.get([]).extend(latest_folders)
    return rows


def materialize(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to a scratch table and read it back, so it is computed only once."""
    spark = rows.sparkSession
    folder = scratch_folder(spark, "rows")
    rows.write.mode("append").parquet(folder)
    return spark.read.schema(rows.schema).parquet(folder)


def materialize_with_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize a DataFrame and return it with the metrics observed during the write."""
    observation = Observation()
    metric_cols = [metric.alias(name) for name, metric in metrics.items()]
    return materialize(rows.observe(observation, *metric_cols)), observation.get


def materialize_counted(rows: DataFrame) -> tuple[DataFrame, int]:
    """Materialize a DataFrame and return it with its row count."""
    materialized_df, metrics = materialize_with_metrics(rows, n_rows=F.expr("count(*)"))
    return materialized_df, metrics["n_rows"]
