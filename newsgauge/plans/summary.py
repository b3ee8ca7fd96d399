"""Incrementally maintain the daily per-country summary of the fact table.

Each load's partial aggregates are stored separately. Rerunning a load replaces them, and the months
affected by the old or new values are recomputed from all partial aggregates. Facts from other loads
are never read.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsgauge.functions.dates import partition_month
from newsgauge.functions.ratings import rating_sum
from newsgauge.model import (
    DAILY_SUMMARY,
    EVENT_FACT,
    LOAD_ID,
    LOCATION,
    RATING,
    SUMMARY_PARTS,
)
from newsgauge.operators.dimensions import keys_to_codes
from newsgauge.sources.scratch import materialize
from newsgauge.sources.tables import conform
from newsgauge.sources.warehouse import Warehouse


def merge_into_summary(
    warehouse: Warehouse, facts: DataFrame, loads: Sequence[str]
) -> bool:
    """Replace the given loads' contribution to the summary and return whether anything changed.

    ``facts`` must include ``cntrycd`` and ``load_id``. Partial aggregates are written last, so an
    interrupted merge is redone on retry.
    """
    partials = warehouse.read(SUMMARY_PARTS)
    in_loads = F.col(LOAD_ID).isin(list(loads))
    totals = facts.groupBy(LOAD_ID, "date_key", "cntrycd").agg(
        F.count("*").alias("n_rows"),
        F.count(RATING).alias("n_rated"),
        F.coalesce(rating_sum(), F.lit(0)).alias("rating_sum"),
        F.lit(partials.selectExpr("coalesce(max(turn) + 1, 0)").first()[0]).alias(
            "turn"
        ),
    )
    new_partials = materialize(conform(totals, SUMMARY_PARTS.plus(LOAD_ID)))
    combined = new_partials.union(partials.filter(in_loads)).drop("turn")
    changed = combined.groupBy(combined.columns).count().filter("count = 1")
    months = [
        month
        for (month,) in changed.select(partition_month("date_key")).distinct().collect()
    ]
    if not months:
        return False
    summary = (
        new_partials.union(partials.filter(~in_loads))
        .filter(partition_month("date_key").isin(months))
        .groupBy("date_key", "cntrycd")
        .agg(
            *(F.sum(name).alias(name) for name in ("n_rows", "n_rated", "rating_sum")),
            F.min(F.struct("turn", LOAD_ID))[LOAD_ID].alias("first_load"),
            F.max(F.struct("turn", LOAD_ID))[LOAD_ID].alias("last_load"),
        )
    )
    warehouse.replace_months(DAILY_SUMMARY, summary, months)
    warehouse.replace_loads(SUMMARY_PARTS, new_partials, loads)
    return True


def refresh_summary(warehouse: Warehouse, loads: Sequence[str]) -> None:
    """Refresh the summary from the given loads' stored facts, if the summary table exists."""
    if warehouse.holds(DAILY_SUMMARY):
        locations = {LOCATION: warehouse.read(LOCATION.stored)}
        facts = keys_to_codes(warehouse.read(EVENT_FACT, loads), locations)
        merge_into_summary(warehouse, facts, loads)


def initialize_summary(warehouse: Warehouse) -> None:
    """Build the summary from the full fact table. Later jobs that change facts keep it up to date."""
    if not warehouse.holds(DAILY_SUMMARY):
        warehouse.clear(DAILY_SUMMARY)
    loads = {*warehouse.loads(EVENT_FACT), *warehouse.loads(SUMMARY_PARTS)}
    refresh_summary(warehouse, sorted(loads))
