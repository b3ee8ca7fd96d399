"""Exact set similarity join that avoids generating candidate pairs from very frequent items.

Uses prefix filtering (Bayardo, Ma and Srikant, "Scaling Up All Pairs Similarity Search", 2007).
Items are ordered by ascending frequency. If a set must share ``t`` items with any match, its last
``t - 1`` items (the suffix) can be pruned, and every matching pair still shares an item in both
prefixes. Pruned items are then counted only for candidates that can still meet the thresholds.

Items with identical owner sets are first merged into one item weighted by their count, and only
sets of comparable size are paired. Owners of an unpruned item are still expanded into pairs,
within the tasks that aggregate them. Merged items and candidate owners are identified by numeric
IDs. Owner names and cutoffs are joined back only after the pairs have been aggregated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from newsgauge.operators.joins import skew_join
from newsgauge.sources.scratch import materialize

# Items with at most this many owners are never pruned: they generate a bounded number of pairs
# per owner, and counting them up front leaves far fewer candidates to verify.
COMMON_ITEM_THRESHOLD = 32

# Hash buckets that break ties between equally frequent items, so a set can prune a subset of them.
TIE_BREAKS = 1024


def find_similar_sets(
    memberships: DataFrame,
    min_shared: int,
    min_percent: int,
    common_above: int = COMMON_ITEM_THRESHOLD,
) -> DataFrame:
    """Return all pairs of owners with similar sets as ``(a, b, n_a, n_b, n_shared)``, with a < b.

    ``memberships`` must have distinct, non-null ``(owner, item)`` rows. A pair qualifies if it shares
    at least ``min_shared`` items and its Jaccard similarity is at least ``min_percent`` percent.
    """
    weighted_memberships = merge_equivalent_items(memberships)
    entries, owners = _mark_pruned_items(
        weighted_memberships, min_shared, min_percent, common_above
    )

    def meets_thresholds(overlap: str) -> str:
        union_size = f"(n_a + n_b - ({overlap}))"
        return f"{overlap} >= {min_shared} AND 100 * ({overlap}) >= {min_percent} * {union_size}"

    def select_owner_metadata(side: str) -> DataFrame:
        aliased_columns = (
            f"{column} AS {column}_{side}" for column in ("name", "cutoff", "n_aside")
        )
        return owners.selectExpr(
            f"owner AS {side}", f"size AS n_{side}", *aliased_columns
        )

    # Any shared item not yet counted is at or beyond the lower of the two cutoffs, so it must be
    # in the pruned suffix of the owner with that cutoff.
    candidates = materialize(
        _generate_candidate_pairs(entries.filter("NOT aside"), min_percent)
        .filter(meets_thresholds("n_a"))
        .groupBy("a", "b")
        .agg(F.sum("weight").alias("counted"))
        .join(select_owner_metadata("a"), "a")
        .join(select_owner_metadata("b"), "b")
        .withColumn("check_a", F.expr("cutoff_a <= cutoff_b"))
        .withColumn("unchecked", F.expr("if(check_a, n_aside_a, n_aside_b)"))
        .filter(meets_thresholds("counted + unchecked"))
    )

    pairs_to_verify = candidates.filter("unchecked > 0").selectExpr(
        "a", "b", "if(check_a, a, b) AS owner", "if(check_a, b, a) AS partner"
    )
    suffix_overlap = (
        skew_join(
            entries.filter("aside").select("owner", "item", "weight"),
            pairs_to_verify,
            ["owner"],
        )
        .join(
            entries.filter("common").selectExpr("owner AS partner", "item"),
            ["partner", "item"],
        )
        .groupBy("a", "b")
        .agg(F.sum("weight").alias("verified"))
    )
    return (
        candidates.join(suffix_overlap, ["a", "b"], "left")
        .selectExpr(
            "least(name_a, name_b) AS a",
            "greatest(name_a, name_b) AS b",
            "if(name_a < name_b, n_a, n_b) AS n_a",
            "if(name_a < name_b, n_b, n_a) AS n_b",
            "counted + coalesce(verified, 0) AS n_shared",
        )
        .filter(meets_thresholds("n_shared"))
    )


def merge_equivalent_items(memberships: DataFrame) -> DataFrame:
    """Return ``(owner, item, weight, n_owners)`` with one new item ID per distinct owner set."""
    owner_sets = materialize(
        memberships.filter("item IS NOT NULL")
        .groupBy("item")
        .agg(F.sort_array(F.collect_set("owner")).alias("owners"))
        .groupBy("owners")
        .agg(F.count("*").alias("weight"))
        .withColumn("item", F.monotonically_increasing_id())
    )
    return owner_sets.selectExpr(
        "explode(owners) AS owner", "item", "weight", "bigint(size(owners)) AS n_owners"
    )


def _generate_candidate_pairs(prefix_entries: DataFrame, min_percent: int) -> DataFrame:
    """Pair each owner ``a`` of an item with its larger owners ``b``, breaking size ties by ID.

    Owners of a common item are joined only within compatible size bands. Other items use a single
    band, because comparing their few owners is cheaper than replicating them across bands.
    """

    def band_sql(size: str) -> str:
        return f"if(common, length(bin({size})), 0)"

    def select_side(side: str, *extra_exprs: str) -> DataFrame:
        return prefix_entries.selectExpr(
            "item", f"owner AS {side}", f"size AS n_{side}", *extra_exprs
        )

    max_band = band_sql(
        f"size * 100 div {min_percent}" if min_percent else f"{2**63 - 1}L"
    )
    smaller = select_side(
        "a", "weight", f"explode(sequence({band_sql('size')}, {max_band})) AS band"
    )
    larger = select_side("b", f"{band_sql('size')} AS band")
    return skew_join(smaller, larger, ["item", "band"]).filter(
        "n_a < n_b OR (n_a = n_b AND a < b)"
    )


def _mark_pruned_items(
    weighted_memberships: DataFrame,
    min_shared: int,
    min_percent: int,
    common_above: int,
) -> tuple[DataFrame, DataFrame]:
    """Return flagged memberships and owner metadata, both with a numeric ``owner`` and set ``size``.

    Memberships have ``common`` and ``aside`` (pruned) flags. Owners have ``name``, ``cutoff`` and
    ``n_aside`` columns. The cutoff is computed from a histogram of the owner's items to avoid
    sorting very large sets.
    """
    position = f"n_owners * {TIE_BREAKS} + pmod(hash(item), {TIE_BREAKS})"
    positioned = weighted_memberships.withColumnRenamed("owner", "name").withColumn(
        "position", F.expr(f"if(n_owners > {common_above}, {position}, 0)")
    )

    owner_window = Window.partitionBy("name")
    min_overlap = f"greatest({min_shared}, (size * {min_percent} + 99) div 100)"
    is_prunable = f"position > 0 AND from_here < {min_overlap}"
    owners = materialize(
        positioned.groupBy("name", "position")
        .agg(F.sum("weight").alias("count"))
        .withColumns(
            {
                "size": F.sum("count").over(owner_window),
                "from_here": F.sum("count").over(
                    owner_window.orderBy(F.desc("position"))
                ),
            }
        )
        .filter(f"size >= {min_shared}")
        .groupBy("name", "size")
        .agg(
            F.expr(f"min(if({is_prunable}, position, {2**63 - 1}L)) AS cutoff"),
            F.expr(f"sum(if({is_prunable}, count, 0)) AS n_aside"),
        )
        .withColumn("owner", F.monotonically_increasing_id())
    )
    entries = skew_join(positioned, owners, ["name"])
    flag_exprs = ["position > 0 AS common", "position >= cutoff AS aside"]
    return (
        materialize(entries.selectExpr("owner", "size", "item", "weight", *flag_exprs)),
        owners,
    )
