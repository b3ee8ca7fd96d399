"""Partitioned Parquet tables that support incremental appends and merges."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, SparkSession

from newsgauge.model import Table
from newsgauge.sources.files import Folder, isolated_append_options
from newsgauge.sources.tables import (
    conform,
    create_empty_df,
    replace_partitions,
    list_partitions,
    table_path,
)

PARTITION = "part"


def mark_upserts(df: DataFrame) -> DataFrame:
    """Mark rows as upserts, which replace any existing row with the same key."""
    return df.selectExpr("*", "true AS keep")


def mark_deletes(df: DataFrame) -> DataFrame:
    """Mark existing rows for deletion from the table."""
    return df.selectExpr("*", "false AS keep")


class PartitionedTable:
    """A table partitioned by an expression over its columns, such as a date.

    The expression must be non-null and low-cardinality, since each value becomes a folder.
    """

    def __init__(
        self, spark: SparkSession, folder: str, table: Table, partition: Column
    ):
        self._spark = spark
        self._table = table
        self._partition = partition.cast("string").alias(PARTITION)
        self._data = Folder(spark, table_path(folder, table))

    def read(self) -> DataFrame:
        return self._stored().drop(PARTITION)

    def read_beside(self, df: DataFrame) -> DataFrame:
        """Read the partitions that rows of ``df`` map to, without listing files in any others."""
        partitions = self._partitions_of(df) if self._data.exists() else []
        return self._stored(partitions).drop(PARTITION)

    def read_where(self, predicate: Callable[[str], bool]) -> DataFrame:
        """Read partitions whose value matches ``predicate``, without listing files in others."""
        partitions = list(filter(predicate, list_partitions(self._data, PARTITION)))
        return self._stored(partitions).drop(PARTITION)

    def append(self, df: DataFrame) -> None:
        writer = (
            self._filed(df).write.mode("append").options(**isolated_append_options())
        )
        writer.partitionBy(PARTITION).parquet(self._data.uri)

    def _filed(self, df: DataFrame) -> DataFrame:
        return (
            conform(df, self._table)
            .select("*", self._partition)
            .hint("rebalance", PARTITION)
        )

    def _partitions_of(self, df: DataFrame) -> list[str]:
        return [
            row[PARTITION] for row in df.select(self._partition).distinct().collect()
        ]

    def _stored(self, partitions: Sequence[str] | None = None) -> DataFrame:
        physical_table = self._table.plus(PARTITION)
        if partitions is None:
            paths = [self._data.uri] if self._data.exists() else []
        else:
            dirs = list_partitions(self._data, PARTITION)
            paths = [
                f"{self._data.uri}/{dirs[value]}"
                for value in partitions
                if value in dirs
            ]
        if not paths:
            return create_empty_df(self._spark, physical_table)
        reader = self._spark.read.schema(physical_table.schema).option(
            "basePath", self._data.uri
        )
        return reader.parquet(*paths)


class MergeTable(PartitionedTable):
    """A table with one row per key, where a merge rewrites only the affected partitions.

    Overwriting multiple partitions is not atomic, so a merge first writes their full new contents
    to a write-ahead journal next to the table, then copies it into place. If interrupted, the next
    merge replays the journal, so no existing row is lost and no change is applied twice.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        table: Table,
        key: Sequence[str],
        partition: Column,
    ):
        super().__init__(spark, folder, table, partition)
        self._key = list(key)
        self._changes = table.plus("keep boolean")
        self._log = Folder(spark, f"{folder}/{table.name}.merges")
        self._journal = Folder(spark, f"{self._log.uri}/journal")

    def merge(self, merge_id: str, changes: Callable[[], DataFrame]) -> bool:
        """Apply changes unless ``merge_id`` was already applied, and return whether the merge ran.

        ``changes`` may read the table, and returns rows flagged by ``mark_upserts`` or
        ``mark_deletes``. A row that moves to another partition needs both a delete and an upsert.
        """
        name = "merge-" + quote(merge_id, safe="")
        self._finish_journal()
        if self._log.exists(f"done/{name}"):
            return False
        changes_df = conform(changes(), self._changes)
        changes_df.write.mode("overwrite").parquet(self._journal.uri)
        affected_partitions = self._stored_and_touched()
        if affected_partitions:
            unchanged_df = self._stored(affected_partitions).join(
                self._journal_rows(), self._key, "left_anti"
            )
            conform(mark_upserts(unchanged_df), self._changes).write.mode(
                "append"
            ).parquet(self._journal.uri)
        self._journal.mark(f"_complete/{name}")
        self._copy_journal(name, affected_partitions)
        return True

    def _journal_rows(self) -> DataFrame:
        return self._spark.read.schema(self._changes.schema).parquet(self._journal.uri)

    def _stored_and_touched(self) -> list[str]:
        existing_partitions = list_partitions(self._data, PARTITION)
        affected_partitions = (
            self._partitions_of(self._journal_rows()) if existing_partitions else []
        )
        return [value for value in affected_partitions if value in existing_partitions]

    def _finish_journal(self) -> None:
        for name in self._journal.entries("_complete"):
            if not self._log.exists(f"done/{name}"):
                self._copy_journal(name, self._stored_and_touched())

    def _copy_journal(self, name: str, affected_partitions: list[str]) -> None:
        merged_df = self._filed(self._journal_rows().filter("keep"))
        replace_partitions(merged_df, self._data.uri, [PARTITION], affected_partitions)
        self._log.mark(f"done/{name}")
