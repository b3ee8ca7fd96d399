"""Dimension members, surrogate key assignment, and lookups between codes and keys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsgauge.functions.ordering import min_struct
from newsgauge.functions.text import concat_labels
from newsgauge.model import DIMENSIONS, Dimension
from newsgauge.operators.joins import lookup_join
from newsgauge.operators.ranking import number_rows
from newsgauge.sources.tables import ByDimension


def count_code_combinations(wide_df: DataFrame) -> DataFrame:
    """Count wide table rows for each combination of all dimension codes and labels.

    The code lists bound the result size, so all four dimensions can be derived from it cheaply.
    """
    return wide_df.groupBy(
        *(column for d in DIMENSIONS for column in d.columns)
    ).count()


def distinct_variants(wide_df: DataFrame, dimension: Dimension) -> DataFrame:
    """Return the distinct combinations of a dimension's code and labels in the wide table."""
    return wide_df.selectExpr(*dimension.columns).distinct()


def filter_new_codes(
    candidates: DataFrame, dim_df: DataFrame, dimension: Dimension
) -> DataFrame:
    """Return candidates whose code is not in the dimension yet. Labels are not compared."""
    return lookup_join(
        candidates, dim_df.select(dimension.code), dimension.code, "left_anti"
    )


def deduplicate_by_code(candidates: DataFrame, dimension: Dimension) -> DataFrame:
    """Keep the smallest label tuple per code, with the code's candidate count as ``n_variants``."""
    return (
        candidates.groupBy(dimension.code)
        .agg(
            min_struct(dimension.labels).alias("chosen"),
            F.count("*").alias("n_variants"),
        )
        .selectExpr(
            dimension.code,
            *(f"chosen.{name}" for name in dimension.labels),
            "n_variants",
        )
    )


def to_member_listing(
    members: DataFrame, dimension: Dimension, *extra_cols: Column | str
) -> DataFrame:
    """Project members to the common schema ``(dimension, code, *extra_cols, labels)``."""
    return members.select(
        F.expr(f"'{dimension.stored.name}' AS dimension"),
        F.expr(f"{dimension.code} AS code"),
        *extra_cols,
        concat_labels(dimension.labels).alias("labels"),
    )


def to_variant_listing(candidates: DataFrame, dimension: Dimension) -> DataFrame:
    """Project distinct candidates to ``(code, labels, n_variants)``, counting variants per code."""
    listing = to_member_listing(candidates, dimension).drop("dimension")
    return listing.join(
        listing.groupBy("code").agg(F.count("*").alias("n_variants")), "code"
    )


def next_surrogate_key(dim_df: DataFrame, dimension: Dimension) -> int:
    """Return the highest surrogate key plus one, or 0 for an empty dimension."""
    return dim_df.selectExpr(f"coalesce(max({dimension.key}) + 1, 0)").first()[0]


def assign_surrogate_keys(
    members: DataFrame, dimension: Dimension, start_key: int
) -> DataFrame:
    """Assign consecutive surrogate keys from ``start_key``. Member codes must be unique."""
    return number_rows(members, dimension.code, dimension.key, start_key)


def codes_to_keys(df: DataFrame, dim_tables: ByDimension) -> DataFrame:
    """Replace codes with surrogate keys.

    Rows with an unmatched code are dropped. A code matching several members duplicates the row.
    """
    for dimension, dim_df in dim_tables.items():
        key_lookup = dim_df.selectExpr(dimension.code, dimension.key)
        df = lookup_join(df, key_lookup, dimension.code).drop(dimension.code)
    return df


def keys_to_codes(facts: DataFrame, dim_tables: ByDimension) -> DataFrame:
    """Replace keys with codes, preserving column order. Rows with orphaned keys are dropped."""
    key_to_code = {dimension.key: dimension.code for dimension in dim_tables}
    output_cols = [key_to_code.get(column, column) for column in facts.columns]
    for dimension, dim_df in dim_tables.items():
        facts = lookup_join(
            facts, dim_df.selectExpr(dimension.key, dimension.code), dimension.key
        )
    return facts.selectExpr(*output_cols)
