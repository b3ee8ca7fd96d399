"""Read and write table folders: one Parquet file or dataset per table, named ``<table>.parquet``.

Warehouse layers and snapshots from external systems both use this layout.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsgauge.model import (
    DIMENSIONS,
    EVENT_FEED,
    LOAD_ID,
    MENTION_FEED,
    Dimension,
    Period,
    Table,
)
from newsgauge.sources.files import Folder

ByDimension = dict[Dimension, DataFrame]


def table_path(folder: str, table: Table) -> str:
    return f"{folder}/{table.name}.parquet"


def read_table(spark: SparkSession, folder: str, table: Table) -> DataFrame:
    """Read a table using its declared schema."""
    df = spark.read.schema(table.schema).parquet(table_path(folder, table))
    return df.selectExpr(*table.columns)


def read_if_present(spark: SparkSession, folder: str, table: Table) -> DataFrame:
    """Like ``read_table``, but return an empty DataFrame if the table does not exist."""
    exists = Folder(spark, table_path(folder, table)).exists()
    return read_table(spark, folder, table) if exists else create_empty_df(spark, table)


def create_empty_df(spark: SparkSession, table: Table) -> DataFrame:
    """Create an empty DataFrame with the table's schema."""
    columns = [
        f"cast(NULL AS {data_type}) AS {name}"
        for name, data_type in table.types.items()
    ]
    return spark.range(0).selectExpr(*columns).limit(0)


def conform(df: DataFrame, table: Table) -> DataFrame:
    """Select the table's columns by name, in schema order, and cast them to the declared types."""
    types = table.types.items()
    return df.selectExpr(
        *(f"cast({name} AS {data_type}) AS {name}" for name, data_type in types)
    )


def read_code_tables(spark: SparkSession, folder: str) -> ByDimension:
    """Read the manually maintained code table for each dimension."""
    return {
        dimension: read_table(spark, folder, dimension.code_table)
        for dimension in DIMENSIONS
    }


def read_members(spark: SparkSession, folder: str) -> ByDimension:
    """Read the stored members of each dimension, including their keys."""
    return {
        dimension: read_table(spark, folder, dimension.stored)
        for dimension in DIMENSIONS
    }


def with_batch_date(feed_df: DataFrame) -> DataFrame:
    """Add ``batch_date``, the date of each row's source file."""
    return feed_df.withColumn("batch_date", F.expr("date(file_ts)"))


def read_feed(
    spark: SparkSession, folder: str, feed: Table, period: Period | None = None
) -> DataFrame:
    """Read a feed with its ``batch_date``, optionally filtered to rows delivered in ``period``.

    Ingested feeds are partitioned by file date. Their ``batch_date`` is derived from the partition
    column, so filters on it benefit from partition pruning.
    """
    if Folder(spark, table_path(folder, feed)).has_match(f"{LOAD_ID}=????-??-??"):
        partitioned_df = read_table(spark, folder, feed.plus(LOAD_ID))
        df = partitioned_df.selectExpr(*feed.columns, f"date({LOAD_ID}) AS batch_date")
    else:
        df = with_batch_date(read_table(spark, folder, feed))
    return (
        df.filter(F.col("batch_date").between(period.first, period.last))
        if period
        else df
    )


def read_feeds(
    spark: SparkSession, folder: str, period: Period | None = None
) -> tuple[DataFrame, DataFrame]:
    """Read the event feed and the mention feed."""
    return (
        read_feed(spark, folder, EVENT_FEED, period),
        read_feed(spark, folder, MENTION_FEED, period),
    )


def list_partitions(folder: Folder, column: str) -> dict[str, str]:
    """Map each partition value of ``column`` to its subfolder name."""
    prefix = f"{column}="
    names = [name for name in folder.entries() if name.startswith(prefix)]
    return {unquote(name.removeprefix(prefix)): name for name in names}


def replace_partitions(
    df: DataFrame,
    path: str,
    partition_cols: Sequence[str],
    values: Iterable[str],
    file_format: str = "parquet",
    **options: str,
) -> None:
    """Overwrite the partitions for the given ``values`` of the first partition column with ``df``.

    Spark's dynamic partition overwrite skips partitions that receive no new rows. These stale
    partitions are detected by checking whether an old file still exists, and are then emptied.
    """
    folder = Folder(df.sparkSession, path)
    partition_dirs = list_partitions(folder, partition_cols[0])
    target_dirs = [partition_dirs[value] for value in values if value in partition_dirs]
    old_files = [file for name in target_dirs for file in folder.first_files(name)]

    def build_writer(output_df: DataFrame):
        return output_df.write.format(file_format).options(**options).mode("overwrite")

    build_writer(df).option("partitionOverwriteMode", "dynamic").partitionBy(
        *partition_cols
    ).save(path)
    for old_file in filter(folder.exists, old_files):
        build_writer(df.drop(*partition_cols).limit(0)).save(
            f"{path}/{old_file.rpartition('/')[0]}"
        )
