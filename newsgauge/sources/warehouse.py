"""Parquet warehouse with one folder per layer and optional registration in the Spark catalog.

Only one job may write to a warehouse at a time.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from newsgauge.functions.dates import partition_month
from newsgauge.model import (
    CONTROL,
    CONTROL_TABLES,
    DERIVED_TABLES,
    DIMENSIONS,
    LOAD_ID,
    MONTH,
    PRODUCTION,
    STAGING,
    STAR_TABLES,
    Table,
)
from newsgauge.session import run_concurrently
from newsgauge.sources.files import Folder, isolated_append_options
from newsgauge.sources.scratch import scratch_folder
from newsgauge.sources.tables import (
    ByDimension,
    conform,
    create_empty_df,
    read_if_present,
    read_table,
    replace_partitions,
    list_partitions,
    table_path,
)

# Load id assigned to rows imported from an external system.
IMPORTED_LOAD_ID = "imported"

_DRAFTS = f"{CONTROL}/drafts"
_SUPERSEDED = f"{CONTROL}/superseded"


def _storage_schema(table: Table) -> Table:
    return table.plus(LOAD_ID) if table.by_load else table


def _filed(table: Table, df: DataFrame) -> DataFrame:
    """Prepare rows for storage. Monthly tables are sorted by date to enable data skipping."""
    df = conform(df, _storage_schema(table))
    if not table.by_month:
        return df
    with_month_df = df.withColumn(MONTH, partition_month("date_key"))
    return with_month_df.sortWithinPartitions(*table.partitions, "date_key")


class Warehouse:
    """Manages the tables under one root folder. Missing tables are read as empty."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self._root = Folder(spark, root)
        self._install_drafts()

    @classmethod
    def scratch(cls, spark: SparkSession) -> Warehouse:
        """Create an empty temporary warehouse for a dry run, kept until the application ends."""
        return cls(spark, scratch_folder(spark, "warehouse"))

    def folder(self, name: str) -> str:
        """Return the URI of a layer or any other folder under the root."""
        return f"{self._root.uri}/{name}"

    def path(self, table: Table) -> str:
        return table_path(self.folder(table.layer), table)

    def holds(self, table: Table) -> bool:
        """Return whether the table exists in storage."""
        return self._root.exists(table_path(table.layer, table))

    def is_empty(self, table: Table) -> bool:
        return not self.holds(table) or self.read(table).isEmpty()

    def read(self, table: Table, loads: Sequence[str] | None = None) -> DataFrame:
        """Read the table, including ``load_id`` if it has one, optionally filtered to ``loads``."""
        df = read_if_present(
            self.spark, self.folder(table.layer), _storage_schema(table)
        )
        return df if loads is None else df.filter(F.col(LOAD_ID).isin(list(loads)))

    def loads(self, table: Table) -> list[str]:
        """List the ids of all loads that have ever written rows to a load-partitioned table."""
        return list(list_partitions(Folder(self.spark, self.path(table)), LOAD_ID))

    def members(self) -> ByDimension:
        """Read the stored members of each dimension."""
        return {dimension: self.read(dimension.stored) for dimension in DIMENSIONS}

    def append(self, table: Table, df: DataFrame) -> None:
        """Append rows to the table, matching columns by name."""
        self._writer(table, df).mode("append").options(
            **isolated_append_options()
        ).parquet(self.path(table))

    def append_if_empty(self, table: Table, df: DataFrame) -> bool:
        """Append rows only if the table is empty, and return whether it was."""
        was_empty = self.is_empty(table)
        if was_empty:
            self.append(table, df)
        return was_empty

    def replace(self, table: Table, df: DataFrame) -> None:
        """Overwrite the entire table. ``df`` must not read from the table being overwritten."""
        writer = self._writer(table, df).option("partitionOverwriteMode", "static")
        writer.mode("overwrite").parquet(self.path(table))

    def supersede(self, table: Table, df: DataFrame) -> None:
        """Safely replace a table that cannot be rebuilt, such as a dimension with surrogate keys.

        The new version is fully written before the old one is archived to ``control/superseded``.
        If the job fails right after archiving, reopening the warehouse completes the swap.
        """
        draft_path = table_path(self.folder(f"{_DRAFTS}/{table.layer}"), table)
        if not self.holds(table):
            self.clear(table)
        self._writer(table, df).mode("overwrite").parquet(draft_path)
        layer_folder = Folder(self.spark, self.folder(table.layer))
        layer_folder.archive([f"{table.name}.parquet"], self.folder(_SUPERSEDED))
        self._install_drafts()

    def _install_drafts(self) -> None:
        """Promote drafts whose target table was archived, which implies the draft is complete."""
        for layer in self._root.entries(_DRAFTS):
            drafts = Folder(self.spark, self.folder(f"{_DRAFTS}/{layer}"))
            for name in drafts.entries():
                if not self._root.exists(f"{layer}/{name}"):
                    drafts.move(name, Folder(self.spark, self.folder(layer)))

    def replace_loads(self, table: Table, df: DataFrame, loads: Iterable[str]) -> None:
        """Overwrite the partitions of the given loads with ``df``."""
        replace_partitions(_filed(table, df), self.path(table), table.partitions, loads)

    def replace_months(
        self, table: Table, df: DataFrame, months: Iterable[int]
    ) -> None:
        """Overwrite the given months of a table that is partitioned only by month."""
        replace_partitions(
            _filed(table, df), self.path(table), [MONTH], map(str, months)
        )

    def clear(self, table: Table) -> None:
        """Truncate the table, creating it if it does not exist."""
        self.replace(table, create_empty_df(self.spark, _storage_schema(table)))

    def import_tables(self, folder: str, tables: Sequence[Table]) -> None:
        """Import tables from a table folder, such as a snapshot of an earlier warehouse.

        All target tables must be empty, because keys from two sources cannot be mixed.
        """
        non_empty_tables = [table.name for table in tables if not self.is_empty(table)]
        if non_empty_tables:
            raise FileExistsError(
                f"cannot import into {', '.join(non_empty_tables)}; reset them first"
            )

        def import_table(table: Table) -> None:
            df = read_table(self.spark, folder, table)
            self.append(table, df.withColumn(LOAD_ID, F.lit(IMPORTED_LOAD_ID)))

        run_concurrently(self.spark, [partial(import_table, table) for table in tables])

    def publish(self, name: str) -> None:
        """Register the tables in the ``<name>_staging`` and ``<name>_production`` databases.

        Rerun after each load to make its partitions visible to SQL readers.
        """
        self._create_namespaces(name)
        run_concurrently(
            self.spark, [partial(self._register, name, table) for table in STAR_TABLES]
        )

    def reset(self, name: str) -> None:
        """Drop the twelve star schema tables and their data, and recreate them in the catalog.

        Control and derived tables are truncated first, so an interrupted reset cannot leave behind
        aggregates, or days or files marked as loaded, whose facts have been deleted.
        """

        def recreate_table(table: Table) -> None:
            self.spark.sql(f"DROP TABLE IF EXISTS {_catalog_name(name, table)}")
            self.clear(table)
            self._register(name, table)

        control_folder = Folder(self.spark, self.folder(CONTROL))
        checkpoints = [
            entry for entry in control_folder.entries() if entry.endswith(".checkpoint")
        ]
        control_folder.archive(checkpoints, self.folder(_SUPERSEDED))
        tables_to_clear = [
            table for table in (*CONTROL_TABLES, *DERIVED_TABLES) if self.holds(table)
        ]
        run_concurrently(
            self.spark, [partial(self.clear, table) for table in tables_to_clear]
        )
        self._create_namespaces(name)
        run_concurrently(
            self.spark, [partial(recreate_table, table) for table in STAR_TABLES]
        )

    def describe(self, name: str) -> DataFrame:
        """Return the catalog schema and row count of each published table, one row per column."""

        def describe_table(table: Table) -> DataFrame:
            catalog_df = self.spark.table(_catalog_name(name, table)).drop(
                *table.partitions
            )
            columns = ", ".join(
                f"({ordinal}, '{column}', '{data_type}')"
                for ordinal, (column, data_type) in enumerate(
                    catalog_df.dtypes, start=1
                )
            )
            return catalog_df.selectExpr("count(*) AS n_rows").selectExpr(
                f"'{table.layer}' AS layer",
                f"'{table.name}' AS table_name",
                f"inline(array({columns})) AS (ordinal, column_name, data_type)",
                "n_rows",
            )

        return reduce(DataFrame.unionByName, map(describe_table, STAR_TABLES))

    def _create_namespaces(self, name: str) -> None:
        for layer in (STAGING, PRODUCTION):
            location = _location(self.folder(layer))
            self.spark.sql(
                f"CREATE DATABASE IF NOT EXISTS {_namespace(name, layer)} {location}"
            )

    def _register(self, name: str, table: Table) -> None:
        if not self.holds(table):
            self.clear(table)
        qualified_name = _catalog_name(name, table)
        table_def = _storage_schema(table).plus(*[f"{MONTH} int"] * table.by_month)
        partitioning = (
            f"PARTITIONED BY ({', '.join(table.partitions)})"
            if table.partitions
            else ""
        )
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {qualified_name} ({table_def.schema}) "
            f"USING parquet {partitioning} {_location(self.path(table))}"
        )
        if table.partitions:
            self.spark.sql(f"REPAIR TABLE {qualified_name} SYNC PARTITIONS")
        self.spark.catalog.refreshTable(qualified_name)

    def _writer(self, table: Table, df: DataFrame) -> DataFrameWriter:
        writer = _filed(table, df).write
        return writer.partitionBy(*table.partitions) if table.partitions else writer


def _location(path: str) -> str:
    escaped = path.replace("\\", "\\\\").replace("'", "\\'")
    return f"LOCATION '{escaped}'"


def _namespace(name: str, layer: str) -> str:
    if not (name.isascii() and name.isidentifier()):
        raise ValueError(f"a warehouse name must be a plain identifier, not {name!r}")
    return f"{name}_{layer}"


def _catalog_name(name: str, table: Table) -> str:
    return f"{_namespace(name, table.layer)}.{table.name}"
