"""Identify deliveries in a staging folder so that none is skipped, duplicated or lost.

A standalone file is one delivery, identified by its path and content. A new file always adds
rows, even if it reuses an old name, and redelivering an identical file is a no-op.

Two kinds of top-level folder represent complete batches: ``batch_date=yyyy-MM-dd`` from the daily
job and ``micro_batch=...`` from the streaming job. Each such folder is one delivery, identified by
name only, and replaces any data previously loaded under that name.
"""

from __future__ import annotations

import logging
import re
from collections import defaultdict
from collections.abc import Sequence
from hashlib import sha256
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsgauge.model import DELIVERIES, LOAD_ID
from newsgauge.operators.columns import union_all
from newsgauge.operators.joins import lookup_join
from newsgauge.sources.delimited import read_lines
from newsgauge.sources.files import Folder
from newsgauge.sources.warehouse import Warehouse

_FOLDER_DELIVERY_PATTERN = re.compile(
    r"(batch_date=\d{4}-\d\d-\d\d|micro_batch=[\w-]+)(/|$)"
)
# ``monotonically_increasing_id`` stores the row number within a task in its lower 33 bits.
_IDS_PER_TASK = 1 << 33

_log = logging.getLogger(__name__)


class DeliveryBatch(NamedTuple):
    """Deliveries loaded together: their load IDs keyed by delivery name, and all their lines."""

    load_ids: dict[str, str]
    lines: DataFrame

    @property
    def loads(self) -> list[str]:
        return sorted(self.load_ids.values())


def is_whole_folder(name: str) -> bool:
    return bool(_FOLDER_DELIVERY_PATTERN.fullmatch(name))


def delivery_of(path: str) -> str:
    """Return the name of the delivery that a staging file belongs to."""
    folder_match = _FOLDER_DELIVERY_PATTERN.match(path)
    return folder_match[1] if folder_match else path


def list_pending_deliveries(staging: Folder) -> list[str]:
    """List the fully readable deliveries, logging a warning for hidden files Spark would skip."""
    readable_by_path = dict(staging.walk())
    hidden = [path for path, readable in readable_by_path.items() if not readable]
    if hidden:
        _log.warning(
            "hidden in %s, so not loaded: %s", staging.uri, ", ".join(sorted(hidden))
        )
    folders = set(filter(is_whole_folder, staging.entries()))
    uncommitted = {name for name in folders if staging.exists(f"{name}/_temporary")}
    return sorted(
        {*map(delivery_of, readable_by_path), *folders}
        - {*map(delivery_of, hidden), *uncommitted}
    )


def compute_file_load_ids(lines: DataFrame) -> dict[str, str]:
    """Map each file path to a load ID made of a path suffix and a digest of the path and content.

    The digest uses two sums of line hashes: one unweighted and one weighted by line number. It is
    therefore sensitive to line order but independent of how a file is split across tasks. Only
    per-split aggregates are collected to the driver.
    """
    hashed_df = lines.selectExpr(
        "path",
        "block",
        "cast(xxhash64(line) AS decimal(19)) AS hash",
        f"cast(monotonically_increasing_id() % {_IDS_PER_TASK} AS decimal(10)) AS row",
    )
    agg_exprs = ("count(*)", "sum(hash)", "sum(hash * row)", "min(row)")
    block_stats = (
        hashed_df.groupBy("path", "block").agg(*map(F.expr, agg_exprs)).collect()
    )
    totals = defaultdict(lambda: [0, 0, 0])
    for path, _, *stats in sorted(block_stats):
        (n_lines, hash_sum, weighted_sum, first_row), acc = (
            map(int, stats),
            totals[path],
        )
        rebased_sum = weighted_sum + (acc[0] - first_row) * hash_sum
        totals[path] = [acc[0] + n_lines, acc[1] + hash_sum, acc[2] + rebased_sum]

    def build_load_id(path: str) -> str:
        digest = sha256(f"{totals[path]} {path}".encode()).hexdigest()
        return f"{re.sub('[^A-Za-z0-9.-]', '_', path[-60:])}@{digest[:24]}"

    return {path: build_load_id(path) for path in totals}


def build_delivery_batch(
    warehouse: Warehouse,
    staging: Folder,
    names: Sequence[str],
    lines: DataFrame | None = None,
) -> DeliveryBatch | None:
    """Build a batch of the named deliveries that need loading, or return ``None`` if none do.

    Pass ``lines`` if a stream has already read the standalone files.
    """
    spark = warehouse.spark
    folders = list(filter(is_whole_folder, names))
    files = [name for name in names if not is_whole_folder(name)]
    load_ids = {name: name.removeprefix("batch_date=") for name in folders}
    dfs = []
    if folders:
        load_id = F.expr("replace(substring_index(path, '/', 1), 'batch_date=', '')")
        dfs.append(read_lines(spark, staging.uri, folders).withColumn(LOAD_ID, load_id))
    if files:
        lines = read_lines(spark, staging.uri, files) if lines is None else lines
        file_ids = compute_file_load_ids(lines)
        loaded_ids = find_recorded_values(warehouse, LOAD_ID, list(file_ids.values()))
        if new_ids := {
            path: load_id
            for path, load_id in file_ids.items()
            if load_id not in loaded_ids
        }:
            load_ids |= new_ids
            dfs.append(
                lookup_join(
                    lines, _load_ids_to_df(spark, new_ids).toDF("path", LOAD_ID), "path"
                )
            )
    return DeliveryBatch(load_ids, union_all(dfs).drop("block")) if dfs else None


def find_recorded_values(
    warehouse: Warehouse, column: str, values: list[str]
) -> set[str]:
    """Return the given delivery names or load IDs that already exist in the deliveries table."""
    if not warehouse.holds(DELIVERIES):
        return set()
    recorded_df = (
        warehouse.read(DELIVERIES).select(column).filter(F.col(column).isin(values))
    )
    return {value for (value,) in recorded_df.distinct().collect()}


def record_delivery_batch(warehouse: Warehouse, batch: DeliveryBatch) -> None:
    """Append the batch's delivery names and load IDs to the deliveries table."""
    deliveries_df = _load_ids_to_df(warehouse.spark, batch.load_ids).withColumn(
        "taken_at", F.current_timestamp()
    )
    warehouse.append(DELIVERIES, deliveries_df.coalesce(1))


def _load_ids_to_df(spark: SparkSession, load_ids: dict[str, str]) -> DataFrame:
    return spark.createDataFrame(
        pa.table({"name": [*load_ids], LOAD_ID: [*load_ids.values()]})
    )
