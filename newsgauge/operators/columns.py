"""Structural DataFrame operations: renaming, unions and repartitioning."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame


def rename_in_order(
    df: DataFrame, old_names: Sequence[str], new_names: Sequence[str]
) -> DataFrame:
    """Rename columns sequentially, so renames can chain. Missing columns are ignored."""
    names = df.columns
    for old_name, new_name in zip(old_names, new_names, strict=True):
        names = [new_name if name == old_name else name for name in names]
    return df.toDF(*names)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)


def repartition_for_write(
    df: DataFrame, *partition_cols: str, spread: Sequence[str] = ()
) -> DataFrame:
    """Rebalance and sort rows for a write partitioned by ``partition_cols``.

    This prevents every task from writing a small file to every partition directory. Adaptive query
    execution splits partitions that are too large for one task; ``spread`` adds shuffle keys to
    split them up front.
    """
    return df.hint("rebalance", *partition_cols, *spread).sortWithinPartitions(
        *partition_cols
    )
