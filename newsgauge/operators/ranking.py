"""Top-k selection and gapless row numbering without shuffling to a single partition."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

NUMBERING_BUCKETS = 256


def top_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the first ``k`` rows of each group, with their 1-based rank in ``place``.

    Spark keeps only each task's top rows before the shuffle (for ``k`` up to
    ``spark.sql.optimizer.windowGroupLimitThreshold``), so no task receives an entire large group.
    """
    rank = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn("place", rank).filter(f"place <= {k}")


def number_rows(
    df: DataFrame, unique_col: str, output_col: str, first: int = 0
) -> DataFrame:
    """Number rows consecutively from ``first``.

    Rows are hashed into buckets by ``unique_col`` and numbered within each bucket, offset by the
    row count of all preceding buckets. The numbering is deterministic for a given set of rows.
    """
    bucketed = df.withColumn(
        "bucket", F.expr(f"pmod(hash({unique_col}), {NUMBERING_BUCKETS})")
    )
    bucket_sizes = dict(bucketed.groupBy("bucket").count().collect())
    offsets = accumulate(
        (bucket_sizes.get(b, 0) for b in range(NUMBERING_BUCKETS)), initial=first
    )
    row_number = F.expr(
        f"array({', '.join(f'{offset}L' for offset in offsets)})[bucket]"
        f" + row_number() OVER (PARTITION BY bucket ORDER BY {unique_col}) - 1"
    )
    return bucketed.withColumn(output_col, row_number).drop("bucket")
