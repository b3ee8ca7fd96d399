"""Second job of a load: build the wide table and the staged star schema from staging files."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsgauge.model import (
    DIMENSIONS,
    LOAD_ID,
    PENDING_LOADS,
    QUARANTINE,
    STAGED_FACT,
    WIDE_ROWS,
    Table,
)
from newsgauge.operators.dimensions import count_code_combinations, distinct_variants
from newsgauge.operators.staging import (
    filter_accepted,
    validate_lines,
    filter_rejected,
    with_typed_columns,
)
from newsgauge.quality.checks import (
    QualityError,
    ObservedChecks,
    enforce_observed_checks,
    not_null_checks,
)
from newsgauge.quality.gates import STAGED_GATE_KEYS, WIDE_GATE_KEYS
from newsgauge.session import run_concurrently
from newsgauge.sources.delimited import split_lines
from newsgauge.sources.deliveries import (
    build_delivery_batch,
    record_delivery_batch,
    list_pending_deliveries,
)
from newsgauge.sources.files import Folder
from newsgauge.sources.scratch import (
    materialize,
    materialize_with_metrics,
    scratch_scope,
)
from newsgauge.sources.tables import ByDimension
from newsgauge.sources.warehouse import Warehouse


def stage_files(
    warehouse: Warehouse, staging_dir: str, archive_dir: str, strict: bool = False
) -> list[str]:
    """Stage new deliveries from the staging directory and return their load IDs.

    Files are archived only after both quality gates pass. On failure they stay in place, and the
    next run reloads them without duplicating rows.
    """
    staging = Folder(warehouse.spark, staging_dir)
    pending = list_pending_deliveries(staging)
    if batch := build_delivery_batch(warehouse, staging, pending):
        stage_lines(warehouse, batch.lines, batch.loads, strict)
        record_delivery_batch(warehouse, batch)
    staging.archive(pending, archive_dir)
    return batch.loads if batch else []


def stage_lines(
    warehouse: Warehouse, lines: DataFrame, loads: Sequence[str], strict: bool = False
) -> None:
    """Stage the ``(path, line, load_id)`` rows of the given loads."""
    store_lines(warehouse, lines, loads, strict)
    rebuild_staged_star(warehouse, loads)


def store_lines(
    warehouse: Warehouse, lines: DataFrame, loads: Sequence[str], strict: bool = False
) -> int:
    """Parse each line of the given loads once and write it to the wide or quarantine table.

    Return the number of rows written to the wide table.
    """
    with scratch_scope():
        line_if_rejected = F.expr("nvl2(reason, line, NULL)")
        validated, metrics = materialize_with_metrics(
            validate_lines(lines).withColumn("line", line_if_rejected),
            good=F.expr("count_if(reason IS NULL)"),
        )
        store_wide_rows(
            warehouse,
            filter_accepted(validated),
            filter_rejected(validated),
            loads,
            strict,
        )
    return metrics["good"]


def store_wide_rows(
    warehouse: Warehouse,
    accepted: DataFrame,
    rejected: DataFrame,
    loads: Sequence[str],
    strict: bool = False,
) -> None:
    """Write accepted rows and quarantine rejected ones. If ``strict``, any reject fails the load."""
    if strict:
        _raise_on_bad_rows(rejected)
    run_concurrently(
        warehouse.spark,
        [
            partial(warehouse.replace_loads, WIDE_ROWS, accepted, loads),
            partial(warehouse.replace_loads, QUARANTINE, rejected, loads),
        ],
    )


def rebuild_staged_star(warehouse: Warehouse, loads: Sequence[str]) -> None:
    """Rebuild the staged star schema from the wide rows of the given loads and all pending loads.

    The wide table is scanned once for the four dimensions and once for the fact table. Metrics for
    both quality gates are observed along the way, and the loads are marked pending only if both pass.
    """
    spark = warehouse.spark
    pending = pending_loads(warehouse)
    wide = warehouse.read(WIDE_ROWS, [*pending, *loads])
    null_count_exprs = {
        code: f"sum(if({code} IS NULL, count, 0))" for code in WIDE_GATE_KEYS
    }
    wide_checks = ObservedChecks(
        WIDE_ROWS.name, count_code_combinations(wide), null_count_exprs
    )
    code_counts = materialize(wide_checks.rows)
    enforce_observed_checks([wide_checks], "wide table gate")

    staged = {
        **{d.staged: distinct_variants(code_counts, d) for d in DIMENSIONS},
        STAGED_FACT: with_typed_columns(wide),
    }
    staged_checks = {
        table: ObservedChecks(table.name, staged[table], not_null_checks(key))
        for table, key in STAGED_GATE_KEYS.items()
    }
    run_concurrently(
        spark,
        [
            partial(warehouse.replace, t, checks.rows)
            for t, checks in staged_checks.items()
        ],
    )
    enforce_observed_checks(staged_checks.values(), "staged star gate")

    new_loads = sorted(set(loads) - set(pending))
    if new_loads:
        new_loads_df = spark.range(1, numPartitions=1).select(
            F.explode(F.lit(new_loads)).alias(LOAD_ID)
        )
        warehouse.append(PENDING_LOADS, new_loads_df)


def stage_members(warehouse: Warehouse, wide: DataFrame) -> None:
    """Overwrite the four staged dimensions with the codes and labels in the wide rows."""
    code_counts = materialize(count_code_combinations(wide))
    run_concurrently(
        warehouse.spark,
        [
            partial(warehouse.replace, d.staged, distinct_variants(code_counts, d))
            for d in DIMENSIONS
        ],
    )


def staged_members(warehouse: Warehouse) -> ByDimension:
    return {dimension: warehouse.read(dimension.staged) for dimension in DIMENSIONS}


def pending_loads(warehouse: Warehouse) -> list[str]:
    """Return the IDs of loads that passed the staging quality gates and await the production load."""
    return sorted({row[LOAD_ID] for row in warehouse.read(PENDING_LOADS).collect()})


def bulk_load(
    warehouse: Warehouse,
    table: Table,
    lines: DataFrame,
    prefix: str = "",
    load_id: str = "bulk",
    strict: bool = False,
) -> None:
    """Append the ``(path, line)`` rows under ``prefix`` to a table, mapping fields by position.

    Lines that are malformed or have a value that cannot be cast to its column type are quarantined.
    In ``strict`` mode they fail the load and nothing is written.
    """
    parsed = split_lines(lines.filter(F.col("path").startswith(prefix)), table.columns)
    cast_checks = "".join(
        f" WHEN {name} IS NOT NULL AND try_cast({name} AS {data_type}) IS NULL THEN 'invalid {name}'"
        for name, data_type in table.types.items()
        if data_type != "string"
    )
    reason = F.expr(f"CASE WHEN NOT well_formed THEN 'malformed line'{cast_checks} END")
    validated = parsed.withColumns({"reason": reason, LOAD_ID: F.lit(load_id)})
    if strict:
        _raise_on_bad_rows(filter_rejected(validated))
    run_concurrently(
        warehouse.spark,
        [
            partial(warehouse.append, table, filter_accepted(validated)),
            partial(warehouse.append, QUARANTINE, filter_rejected(validated)),
        ],
    )


def _raise_on_bad_rows(rejected: DataFrame) -> None:
    """Raise if any rows were rejected, reporting a count and an example file for each reason."""
    reason_counts = (
        rejected.groupBy("reason").agg(F.count("*"), F.min("path")).collect()
    )
    if reason_counts:
        messages = (
            f"{n} x {reason}, as in {path}" for reason, n, path in sorted(reason_counts)
        )
        raise QualityError(f"strict load refused: {'; '.join(messages)}")
