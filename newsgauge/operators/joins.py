"""Equi-joins that handle skewed join keys."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Maximum on-disk size of a lookup table to broadcast.
LOOKUP_BYTES = 8 * 1024 * 1024

# Hot keys are detected by sampling. The sample only affects partitioning, never the join result.
SAMPLE_FRACTION = 0.01
MIN_SAMPLED_ROWS = 20
# Each split of a hot key targets 1 / SPLITS_PER_TASK of an average task's rows, because several
# splits may hash to the same task.
SPLITS_PER_TASK = 4


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, which uses file sizes and is very large if unknown."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def would_broadcast(df: DataFrame) -> bool:
    """Return whether the estimated size is within Spark's auto-broadcast join threshold."""
    conf = df.sparkSession._jsparkSession.sessionState().conf()
    return estimate_size_bytes(df) <= conf.autoBroadcastJoinThreshold()


def lookup_join(
    df: DataFrame, lookup: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join a code table or dimension, broadcasting it if small and salting hot keys otherwise."""
    if estimate_size_bytes(lookup) <= LOOKUP_BYTES:
        return df.join(F.broadcast(lookup), key, how)
    return skew_join(df, lookup, [key], how)


def skew_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    both_skewed: bool = False,
    skewed_like: DataFrame | None = None,
) -> DataFrame:
    """Join on ``keys``, salting the hot keys of ``left`` to distribute them across tasks.

    The result is the same as a regular join. Hot key detection reads ``left`` an extra time, so it
    should be a scan; if it is not, pass a scan with the same hot keys as ``skewed_like``. With
    ``both_skewed``, an inner join also salts the hot keys of ``right``. Salting is skipped when
    ``right`` is small enough for Spark to broadcast.
    """
    if how not in ("inner", "left", "left_semi", "left_anti") or (
        both_skewed and how != "inner"
    ):
        raise ValueError(f"a {how} join cannot be salted this way")
    keys = list(keys)
    if would_broadcast(right):
        return left.join(right, keys, how)

    left_hot_keys = find_hot_keys(left if skewed_like is None else skewed_like, keys)
    right_hot_keys = find_hot_keys(right, keys) if both_skewed else {}
    salt_cols = []
    if left_hot_keys:
        left, right = _salt_hot_keys(left, right, keys, left_hot_keys, "left_salt")
        salt_cols.append("left_salt")
    if right_hot_keys:
        right, left = _salt_hot_keys(right, left, keys, right_hot_keys, "right_salt")
        salt_cols.append("right_salt")
    return left.join(right, keys + salt_cols, how).drop(*salt_cols)


def null_safe_anti_join(
    distinct_df: DataFrame, existing: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return rows whose keys have no match in ``existing``, using null-safe equality.

    Use this after an aggregation. Spark would push an anti join below the aggregation, sending all
    duplicates of a hot key to one task. The outer join used here is not pushed down.
    """
    join_condition = F.expr(" AND ".join(f"{key} <=> known_{key}" for key in keys))
    flagged = existing.selectExpr(
        *(f"{key} AS known_{key}" for key in keys), "true AS is_known"
    )
    joined = distinct_df.join(flagged, join_condition, "left")
    return joined.filter("is_known IS NULL").select(distinct_df.columns)


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> dict[int, int]:
    """Map the hash of each hot key to the number of salt values it needs.

    A key is hot if it exceeds one split's share of the rows, so the number of splits bounds the
    number of hot keys. A DataFrame small enough to broadcast fits in one task and is not sampled.
    """
    if would_broadcast(df):
        return {}
    n_splits = SPLITS_PER_TASK * int(
        df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    top_keys = (
        df.select(*keys)
        .sample(SAMPLE_FRACTION, seed=0)
        .select(F.xxhash64(*keys).alias("key_hash"))
        .rollup("key_hash")
        .count()
        .filter(f"count >= {MIN_SAMPLED_ROWS}")
        .orderBy(F.desc("count"))
        .take(n_splits + 1)
    )
    counts = dict(top_keys)
    sample_size = counts.pop(None, 0)
    return {
        key_hash: 2 ** math.ceil(math.log2(n_splits * n / sample_size))
        for key_hash, n in counts.items()
        if n_splits * n > sample_size
    }


def _salt_hot_keys(
    spread: DataFrame,
    other: DataFrame,
    keys: list[str],
    hot_keys: dict[int, int],
    salt_col: str,
) -> tuple[DataFrame, DataFrame]:
    """Salt hot-key rows in ``spread`` and replicate matching ``other`` rows for each salt value."""

    def match_keys(hashes: Sequence[int]) -> str:
        return f"xxhash64({', '.join(keys)}) IN ({', '.join(f'{h}L' for h in hashes)})"

    # Salt counts are powers of two, so there are few IN lists regardless of the number of hot keys.
    by_salt_count = defaultdict(list)
    for key_hash, salt_count in hot_keys.items():
        by_salt_count[salt_count].append(key_hash)
    is_hot = match_keys(list(hot_keys))
    n_salts = f"CASE {' '.join(f'WHEN {match_keys(group)} THEN {n}' for n, group in by_salt_count.items())} END"
    # The partition id separates duplicate rows. Neither hash input depends on row order, so a
    # retried task assigns the same salts.
    salt = (
        f"pmod(xxhash64({', '.join(spread.columns)}, spark_partition_id()), {n_salts})"
    )
    return (
        spread.selectExpr("*", f"if({is_hot}, int({salt}), 0) AS {salt_col}"),
        other.selectExpr(
            "*", f"explode(sequence(0, if({is_hot}, {n_salts} - 1, 0))) AS {salt_col}"
        ),
    )
