"""Helpers for running NumPy code on a Spark task's Arrow batches in chunks of bounded size."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from pathlib import Path
from uuid import uuid4
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from newsgauge.llm.arrays import run_offsets, slices_by_weight
from newsgauge.sources.files import TemporaryFolder
from newsgauge.sources.scratch import shared_root

Batches = Iterable[pa.RecordBatch]

# Lower Spark's 64 MB default: each task holds several times that much outside the executor heap.
BATCH_LIMIT = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 << 20
# Process text in chunks of roughly this size so that they fit in the CPU cache.
TEXT_CHUNK_BYTES = 1 << 19
# Per-row overhead added to the text size, so that chunks of empty strings are also bounded.
ROW_BYTES = 64
# Array sums use blocks of STRETCH elements and merge the results of FAN_IN tasks at a time.
STRETCH, FAN_IN = 1 << 14, 256

_shipped_contexts: WeakSet[SparkContext] = WeakSet()


def ship_library(spark: SparkSession) -> None:
    """Ship this package to the executors once, unless it was already deployed as an archive."""
    sc = spark.sparkContext
    package_dir = Path(__file__).parents[1]
    if sc in _shipped_contexts or not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                str(module.relative_to(package_dir.parent)), module.read_bytes()
            )
    temp_dir = TemporaryFolder(spark, shared_root(spark), "newsgauge-code")
    # Use a unique name: two threads can race here, and Spark rejects duplicate file names.
    archive_name = f"newsgauge-{uuid4().hex}.zip"
    temp_dir.write(archive_name, buffer.getvalue())
    sc.addPyFile(f"{temp_dir.uri}/{archive_name}")
    _shipped_contexts.add(sc)


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: StructType | str
) -> DataFrame:
    """Run ``mapInArrow`` with a function that depends on this package.

    Sets ``BATCH_LIMIT`` to ``BATCH_BYTES`` unless the session already configures it.
    """

    def run_and_release_memory(batches: Batches) -> Batches:
        yield from func(batches)
        # The Python worker is reused across tasks and would otherwise retain its peak memory.
        for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
            pool.release_unused()

    spark = df.sparkSession
    if spark.conf.get(BATCH_LIMIT, None) is None:
        spark.conf.set(BATCH_LIMIT, BATCH_BYTES)
    ship_library(spark)
    return df.mapInArrow(run_and_release_memory, schema)


def build_output_schema(
    df: DataFrame, cols: Sequence[str], new_cols_ddl: str
) -> StructType:
    """Return the schema of ``cols`` in ``df``, followed by the fields in ``new_cols_ddl``."""
    return StructType([*df.select(*cols).schema, *StructType.fromDDL(new_cols_ddl)])


def split_batches(
    batches: Batches, max_bytes: int = TEXT_CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield chunks with roughly ``max_bytes`` of ``text``. A longer text is never split."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).to_numpy() + ROW_BYTES
        yield from (
            batch[row_slice] for row_slice in slices_by_weight(sizes, max_bytes)
        )


def map_texts(
    df: DataFrame,
    func: Callable[[pa.Array], dict[str, pa.Array | np.ndarray]],
    new_cols_ddl: str,
    max_bytes: int = TEXT_CHUNK_BYTES,
) -> DataFrame:
    """Replace ``text`` with the ``new_cols_ddl`` columns that ``func`` computes per text array."""
    passthrough_cols = [name for name in df.columns if name != "text"]

    def process_batches(batches: Batches) -> Batches:
        for chunk in split_batches(batches, max_bytes):
            yield pa.record_batch(
                {name: chunk[name] for name in passthrough_cols} | func(chunk["text"])
            )

    return map_batches(
        df, process_batches, build_output_schema(df, passthrough_cols, new_cols_ddl)
    )


def iter_group_batches(
    batches: Batches, keys: Sequence[str]
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield batches of complete groups and their offsets from rows sorted by integer ``keys``."""

    def get_group_offsets(rows: pa.RecordBatch) -> np.ndarray:
        return run_offsets(*(rows[key].to_numpy() for key in keys))

    pending_group = None
    for batch in batches:
        rows = (
            batch
            if pending_group is None
            else pa.concat_batches([pending_group, batch])
        )
        offsets = get_group_offsets(rows)[:-1]
        if len(offsets) > 1:
            yield rows[: offsets[-1]], offsets
        if len(offsets):
            pending_group = rows[offsets[-1] :]
    if pending_group is not None:
        yield pending_group, get_group_offsets(pending_group)


def sum_over_tasks(
    df: DataFrame, func: Callable[[pa.RecordBatch], np.ndarray], shape: tuple[int, ...]
) -> np.ndarray:
    """Sum the arrays of fixed ``shape`` that ``func`` returns for each chunk of ``df``.

    ``df`` must have a ``text`` column. Each task computes a partial sum, and a two-level tree
    aggregation merges them. Only the final sum is collected to the driver.
    """

    def sum_partition(batches: Batches) -> Batches:
        partial_sum = np.zeros(shape)
        for chunk in split_batches(batches):
            partial_sum += func(chunk)
        group_id = TaskContext.get().partitionId() // FAN_IN
        flat = partial_sum.ravel()
        for start in range(0, flat.size, STRETCH):
            if (block := flat[start : start + STRETCH]).any():
                values = [block.tobytes()]
                yield pa.record_batch(
                    {"start": [start], "team": [group_id], "numbers": values}
                )

    def merge_partial_sums(group: pa.Table) -> pa.Table:
        values = sum(np.frombuffer(block.as_buffer()) for block in group["numbers"])
        return group[:1].set_column(2, "numbers", pa.array([values.tobytes()]))

    schema = "start long, team long, numbers binary"
    sums_df = map_batches(df, sum_partition, schema)
    for keys in (["start", "team"], ["start"]):
        sums_df = sums_df.groupBy(*keys).applyInArrow(merge_partial_sums, schema)
    result = np.zeros(shape)
    for start, _, values in sums_df.collect():
        result.ravel()[start : start + STRETCH] = np.frombuffer(values)
    return result
