"""Aggregates that select one row per group.

Unlike window functions, they use map-side aggregation, so no task receives all of a large group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def min_struct(columns: Sequence[str]) -> Column:
    """Return the group's minimum row as a struct, ordered by ``columns`` with nulls last."""
    fields = ", ".join(
        f"{column} IS NULL AS no_{column}, {column}" for column in columns
    )
    return F.expr(f"min(struct({fields}))")


def arg_max(value: str, score: str) -> Column:
    """Return the group's highest-scoring value, breaking ties by smallest value."""
    return F.expr(f"min(struct(-({score}) AS rank, {value} AS value)).value")
