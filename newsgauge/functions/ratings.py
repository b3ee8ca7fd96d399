"""Exact means of ratings.

Ratings are summed as decimals and divided once, so the mean is independent of partitioning.
Spark's ``avg`` would round a decimal mean to five places before any later rounding.
Arguments are column names or SQL expressions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from newsgauge.model import RATING

ROUNDED_TYPE = "decimal(5,2)"


def _sum_sql(rating: str) -> str:
    # The highest precision that Spark still sums as 64-bit integers; the sum has 17 integer digits.
    return f"sum(cast({rating} AS decimal(8,1)))"


def rating_sum(rating: str = RATING) -> Column:
    """Return the exact sum of the group's non-null ratings."""
    return F.expr(_sum_sql(rating))


def mean_from_totals(total: str, count: str) -> Column:
    """Return ``total / count`` as the nearest double, or null if ``count`` is 0.

    Equal fractions produce identical doubles.
    """
    return F.expr(f"try_divide(double(({total}) * 10), double(({count}) * 10))")


def rounded_mean_from_totals(total: str, count: str) -> Column:
    """Round ``total / count`` to two decimals, half away from zero; null if ``count`` is 0."""
    quotient = f"try_divide(cast({total} AS decimal(18,1)), {count})"
    return F.expr(f"cast(round({quotient}, 2) AS {ROUNDED_TYPE})")


def mean_rating(rating: str = RATING) -> Column:
    """Return the mean of the group's non-null ratings as a double."""
    return mean_from_totals(_sum_sql(rating), f"count({rating})")


def rounded_mean_rating(rating: str = RATING) -> Column:
    """Return the mean of the group's non-null ratings, rounded to two decimals."""
    return rounded_mean_from_totals(_sum_sql(rating), f"count({rating})")
