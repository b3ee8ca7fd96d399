"""Maintenance jobs for the production star schema and its derived tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsgauge.functions.ordering import arg_max
from newsgauge.functions.text import null_if_unknown
from newsgauge.model import (
    DIMENSIONS,
    EVENT_FACT,
    EVENT_GRAIN,
    EVENT_GRAIN_FACT,
    KEYS,
    LOAD_ID,
    MERGED_MEMBERS,
    SUMMARY_PARTS,
    Dimension,
)
from newsgauge.operators.columns import union_all
from newsgauge.operators.dimensions import (
    deduplicate_by_code,
    filter_new_codes,
    assign_surrogate_keys,
)
from newsgauge.operators.joins import lookup_join, skew_join
from newsgauge.plans.production import first_unused_key, record_label_conflicts
from newsgauge.plans.summary import refresh_summary
from newsgauge.sources.scratch import materialize, materialize_with_metrics
from newsgauge.sources.warehouse import Warehouse


def rebuild_event_grain(warehouse: Warehouse, facts: DataFrame) -> None:
    """Rebuild the event-grain fact table by aggregating each event's mentions into one row.

    Weighting by ``n_rows`` reproduces any mean of the mention-grain fact table. An event ID whose
    rows differ in any attribute keeps one row per variant.
    """
    events = facts.groupBy(*EVENT_GRAIN).agg(
        F.count("*").alias("n_rows"),
        F.count_distinct(null_if_unknown("evntname")).alias("n_articles"),
    )
    warehouse.replace(EVENT_GRAIN_FACT, events)


def refresh_labels(
    warehouse: Warehouse, dimension: Dimension, code_table: DataFrame
) -> DataFrame:
    """Upsert a dimension from its code table and return its members with a ``status`` column.

    Loads are insert-only, so labels go stale. Existing members keep their surrogate key and take
    the current labels (``updated`` or ``unchanged``), and new codes get a member (``inserted``).
    Codes that are missing from the code table (``unlisted``) or have multiple label variants
    (``conflict``) are left as they are. Conflicts are also recorded.
    """
    stored = warehouse.read(dimension.stored)
    variants = code_table.filter(f"{dimension.code} IS NOT NULL").distinct()
    deduplicated = materialize(deduplicate_by_code(variants, dimension))

    labels = ", ".join(dimension.labels)
    current = deduplicated.selectExpr(
        dimension.code, f"struct({labels}) AS listed", "n_variants"
    )
    refreshed = stored.join(current, dimension.code, "left").selectExpr(
        dimension.key,
        dimension.code,
        *(
            f"if(n_variants = 1, listed.{name}, {name}) AS {name}"
            for name in dimension.labels
        ),
        f"""CASE WHEN n_variants IS NULL THEN 'unlisted'
                 WHEN n_variants > 1 THEN 'conflict'
                 WHEN listed <=> struct({labels}) THEN 'unchanged'
                 ELSE 'updated' END AS status""",
    )
    new_codes = filter_new_codes(
        deduplicated.filter("n_variants = 1").drop("n_variants"), stored, dimension
    )
    inserted = assign_surrogate_keys(
        new_codes, dimension, first_unused_key(warehouse, dimension)
    )
    members, metrics = materialize_with_metrics(
        refreshed.unionByName(inserted.withColumn("status", F.lit("inserted"))),
        changes=F.expr("count_if(status IN ('updated', 'inserted'))"),
    )

    record_label_conflicts(warehouse, dimension, variants)
    if metrics["changes"]:
        warehouse.supersede(dimension.stored, members)
    return members


def deduplicate_members(warehouse: Warehouse) -> int:
    """Keep the member with the smallest key for each code and return the number removed.

    Duplicate members cause join fan-out: a load writes a fact once per member of its code. Among
    facts that are identical after key remapping, only those with the most frequent combination of
    old keys are kept, which preserves legitimate repeats and drops the fan-out copies. The fact
    table is repaired before any member is removed, so no foreign key is orphaned and an
    interrupted run can be retried.
    """
    merges, metrics = materialize_with_metrics(
        union_all(
            _find_duplicate_members(members, d)
            for d, members in warehouse.members().items()
        ),
        n_removed=F.count("*"),
        dimensions=F.collect_set("dimension"),
    )
    if not metrics["n_removed"]:
        return 0
    recorded = warehouse.read(MERGED_MEMBERS)
    warehouse.append(
        MERGED_MEMBERS, merges.join(recorded, MERGED_MEMBERS.columns, "left_anti")
    )
    warehouse.supersede(
        EVENT_FACT, _deduplicate_merged_facts(warehouse.read(EVENT_FACT), merges)
    )
    refresh_summary(warehouse, warehouse.loads(SUMMARY_PARTS))
    if warehouse.holds(EVENT_GRAIN_FACT):
        rebuild_event_grain(warehouse, warehouse.read(EVENT_FACT))
    for dimension, members in warehouse.members().items():
        if dimension.stored.name in metrics["dimensions"]:
            removed = _filter_dimension_merges(merges, dimension).selectExpr(
                f"removed_key AS {dimension.key}"
            )
            warehouse.supersede(
                dimension.stored, members.join(removed, dimension.key, "left_anti")
            )
    return metrics["n_removed"]


def _find_duplicate_members(members: DataFrame, dimension: Dimension) -> DataFrame:
    return members.selectExpr(
        f"'{dimension.stored.name}' AS dimension",
        f"{dimension.key} AS removed_key",
        f"min({dimension.key}) OVER (PARTITION BY {dimension.code}) AS surviving_key",
    ).filter("removed_key != surviving_key")


def _filter_dimension_merges(merges: DataFrame, dimension: Dimension) -> DataFrame:
    return merges.filter(F.col("dimension") == dimension.stored.name)


def with_surviving_keys(facts: DataFrame, merges: DataFrame) -> DataFrame:
    """Remap facts to surviving keys, adding ``old_keys`` and a ``touches`` flag for affected rows."""
    facts = facts.withColumns({"old_keys": F.array(*KEYS), "touches": F.lit(False)})
    for dimension in DIMENSIONS:
        key_expr = f"explode(array(removed_key, surviving_key)) AS {dimension.key}"
        key_mapping = (
            _filter_dimension_merges(merges, dimension)
            .selectExpr(key_expr, "surviving_key")
            .distinct()
        )
        updates = {
            dimension.key: F.coalesce("surviving_key", dimension.key),
            "touches": F.expr("touches OR surviving_key IS NOT NULL"),
        }
        joined = lookup_join(facts, key_mapping, dimension.key, "left")
        facts = joined.withColumns(updates).drop("surviving_key")
    return facts


def _deduplicate_merged_facts(facts: DataFrame, merges: DataFrame) -> DataFrame:
    """Remap keys and drop fan-out copies, preserving load IDs. Only affected rows are shuffled."""
    remapped = with_surviving_keys(facts, merges)
    fact_struct = F.struct(*EVENT_FACT.columns).alias("fact")
    affected = materialize(
        remapped.filter("touches").select(fact_struct, "old_keys", LOAD_ID)
    )
    most_frequent_keys = (
        affected.groupBy("fact", "old_keys")
        .count()
        .groupBy("fact")
        .agg(arg_max("old_keys", "count").alias("old_keys"))
    )
    deduplicated = skew_join(
        affected, most_frequent_keys, ["fact", "old_keys"], "left_semi"
    )
    unaffected = remapped.filter("NOT touches").select(facts.columns)
    return unaffected.union(deduplicated.select("fact.*", LOAD_ID))
