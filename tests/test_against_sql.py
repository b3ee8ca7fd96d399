"""Test that each job with an exact result matches the columns and rows of its reference SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from newsgauge.networks import countries
from newsgauge.networks import sql as network_sql
from newsgauge.plans import dry_runs, previews
from newsgauge.plans import sql as plan_sql
from newsgauge.quality import (
    expectations,
    feed_audits,
    gates,
    late_mentions,
    load_audits,
)
from newsgauge.quality import sql as quality_sql
from newsgauge.reports import drilldowns, explore, outlets, stability, trends, volume
from newsgauge.reports import sql as report_sql
from tests.compare import assert_matches_sql, get_physical_plan, watching_writes

REFERENCE_SQL = {
    countries.country_pair_relations: network_sql.COUNTRY_PAIR_RELATIONS,
    drilldowns.stability_rollup: report_sql.STABILITY_ROLLUP,
    drilldowns.event_class_drilldown: report_sql.EVENT_CLASS_DRILLDOWN,
    drilldowns.actor_religion_cube: report_sql.ACTOR_RELIGION_CUBE,
    dry_runs.backfill_staging: plan_sql.BACKFILLED_WIDE_ROWS,
    dry_runs.load_fact: plan_sql.KEYED_FACTS,
    dry_runs.load_production: plan_sql.PRODUCTION_FACTS,
    dry_runs.feeds_to_stability_report: plan_sql.STABILITY_FROM_FEEDS,
    dry_runs.reset_warehouse: plan_sql.EMPTY_TABLE_COLUMNS,
    dry_runs.stage_dimension_members: plan_sql.STAGED_MEMBERS,
    dry_runs.extend_calendar: plan_sql.EXTENDED_CALENDAR,
    dry_runs.event_grain_fact: plan_sql.EVENT_GRAIN_FACTS,
    dry_runs.merge_daily_summary: plan_sql.MERGED_DAILY_SUMMARY,
    dry_runs.recover_held_facts: plan_sql.RECOVERED_FACTS,
    dry_runs.restore_star_from_exports: plan_sql.RESTORED_FACTS,
    dry_runs.merge_duplicate_members: plan_sql.FACTS_OF_MERGED_MEMBERS,
    dry_runs.bulk_load_wide_rows: plan_sql.WELL_FORMED_ROWS,
    dry_runs.archive_wide_by_month: plan_sql.ARCHIVE_FOLDERS,
    dry_runs.clean_staging_text: plan_sql.STAGED_ROWS,
    dry_runs.export_keyed_facts: plan_sql.KEYED_FACTS,
    dry_runs.replace_staged_fact: plan_sql.STAGED_FACTS,
    dry_runs.append_keyed_facts: plan_sql.FACT_ROWS_BY_LOAD,
    dry_runs.adopt_star: plan_sql.ADOPTED_TABLE_COLUMNS,
    dry_runs.archived_wide_rows: plan_sql.ARCHIVED_WIDE_ROWS,
    dry_runs.fill_empty_tables: plan_sql.FILLED_TABLES,
    dry_runs.backfill_everything: plan_sql.ALL_WIDE_ROWS,
    expectations.feed_expectations: quality_sql.FEED_EXPECTATION_OUTCOMES,
    expectations.fact_expectations: quality_sql.FACT_EXPECTATION_OUTCOMES,
    explore.find_events: report_sql.UNATTRIBUTED_CONFLICT_EVENTS,
    explore.flat_facts: report_sql.FLAT_FACTS,
    explore.table_sizes: report_sql.TABLE_SIZES,
    explore.ratings_by: report_sql.RATINGS_BY_ACTOR_CLASS,
    explore.mentions_by: report_sql.MENTIONS_BY_RELIGION_AND_CLASS,
    explore.sorted_mentions: report_sql.MENTIONS_BY_PLACE,
    explore.daily_world_rating: report_sql.DAILY_WORLD_RATING,
    explore.events_by_date_key: report_sql.EVENTS_BY_DATE_KEY,
    explore.events_by_weekday: report_sql.EVENTS_BY_WEEKDAY,
    explore.events_by_calendar_day: report_sql.EVENTS_BY_CALENDAR_DAY,
    explore.event_delivery_lags: report_sql.EVENT_DELIVERY_LAGS,
    explore.fact_calendar: report_sql.FACT_CALENDAR,
    feed_audits.feed_availability: quality_sql.FEED_AVAILABILITY,
    feed_audits.feed_column_profile: quality_sql.FEED_COLUMN_PROFILE,
    feed_audits.dedupe_event_feed: quality_sql.FIRST_DELIVERIES,
    gates.stage_quality_gates: quality_sql.STAGING_GATES,
    gates.star_quality_gates: quality_sql.STAR_CHECKS,
    gates.load_key_checks: quality_sql.LOAD_KEY_CHECKS,
    gates.load_row_checks: quality_sql.LOAD_ROW_CHECKS,
    gates.load_gate_verdicts: quality_sql.LOAD_GATE_VERDICTS,
    late_mentions.late_mention_loss: quality_sql.LATE_MENTION_LOSS,
    late_mentions.recover_late_mentions: quality_sql.RECOVERED_MENTIONS,
    load_audits.rejected_events: quality_sql.REJECTED_VALUES,
    load_audits.load_reconciliation: quality_sql.LOAD_RECONCILIATION,
    load_audits.code_table_audit: quality_sql.CODE_TABLE_FINDINGS,
    load_audits.repeated_fact_audit: quality_sql.REPEATED_FACTS,
    load_audits.key_resolution_audit: quality_sql.UNRESOLVED_KEYS,
    load_audits.quarantine_summary: quality_sql.QUARANTINE_SUMMARY,
    outlets.outlet_coverage_profile: report_sql.OUTLET_COVERAGE_PROFILE,
    outlets.outlet_concentration: report_sql.OUTLET_CONCENTRATION,
    outlets.outlet_overlap_pairs: report_sql.OUTLET_OVERLAP_PAIRS,
    outlets.outlet_adjusted_stability: report_sql.OUTLET_ADJUSTED_STABILITY,
    previews.rename_feed_columns: plan_sql.RENAMED_MENTIONS,
    previews.events_with_fallbacks: plan_sql.EVENTS_WITH_FALLBACKS,
    previews.located_events: plan_sql.LOCATED_EVENTS,
    previews.filled_pairs: plan_sql.FILLED_PAIRS,
    previews.mention_essentials: plan_sql.MENTION_ESSENTIALS,
    previews.keyed_facts: plan_sql.KEYED_FACTS,
    previews.events_by_role: plan_sql.EVENTS_BY_ROLE,
    previews.staged_fact: plan_sql.STAGED_FACTS,
    previews.raw_pairs: plan_sql.RAW_PAIRS,
    previews.labelled_pairs: plan_sql.ALL_WIDE_ROWS,
    previews.facts_with_member_keys: plan_sql.FACTS_WITH_MEMBER_KEYS,
    previews.facts_with_date_key: plan_sql.FACTS_WITH_DATE_KEY,
    previews.unseen_variants: plan_sql.UNSEEN_VARIANTS,
    previews.staged_variants: plan_sql.STAGED_VARIANTS,
    previews.event_months: plan_sql.EVENT_MONTHS,
    previews.typed_events: plan_sql.TYPED_EVENTS,
    stability.stability_by_continent: report_sql.STABILITY_BY_CONTINENT,
    stability.stability_comparison: report_sql.STABILITY_COMPARISON,
    stability.stability_change_significance: report_sql.STABILITY_CHANGE_SIGNIFICANCE,
    stability.country_stability_ranking: report_sql.COUNTRY_STABILITY_RANKING,
    stability.rating_distribution: report_sql.RATING_DISTRIBUTION,
    stability.mention_weight_bias: report_sql.MENTION_WEIGHT_BIAS,
    trends.rolling_country_stability: report_sql.ROLLING_COUNTRY_STABILITY,
    trends.weekly_region_trend: report_sql.WEEKLY_REGION_TREND,
    trends.stability_shocks: report_sql.STABILITY_SHOCKS,
    trends.unrest_spells: report_sql.UNREST_SPELLS,
    trends.country_stability_trend: report_sql.COUNTRY_STABILITY_TREND,
    trends.country_stability_correlation: report_sql.COUNTRY_STABILITY_CORRELATION,
    trends.stability_turning_point: report_sql.STABILITY_TURNING_POINT,
    volume.event_types_by_country: report_sql.EVENT_TYPES_BY_COUNTRY,
    volume.events_over_period: report_sql.EVENTS_OVER_PERIOD,
    volume.top_events_by_country: report_sql.TOP_EVENTS_BY_COUNTRY,
    volume.top_actors_by_region: report_sql.TOP_ACTORS_BY_REGION,
    volume.event_mix_shift: report_sql.EVENT_MIX_SHIFT,
}

UNSCALABLE_OPERATORS = ("CartesianProduct", "BroadcastNestedLoopJoin", "EvalPython")


def assert_scalable(rows) -> None:
    plan = get_physical_plan(rows)
    assert not [operator for operator in UNSCALABLE_OPERATORS if operator in plan]


def compare(spark, job, folder: str) -> None:
    result_df = job(spark, folder)
    assert_matches_sql(result_df, folder, REFERENCE_SQL[job])
    assert_scalable(result_df)


@pytest.fixture(scope="module")
def comparisons(request, spark):
    """Run the selected comparisons concurrently, since each one alone leaves most cores idle.

    The physical plan of every intermediate write is also checked for unscalable operators.
    """
    selected_items = [
        item for item in request.session.items if item.module is request.module
    ]
    cases = [
        (item.callspec.params["job"], item.callspec.params["tables"])
        for item in selected_items
    ]
    pool = ThreadPoolExecutor(max_workers=6)
    with watching_writes(assert_scalable):
        yield {
            (job, tables): pool.submit(
                compare, spark, job, request.getfixturevalue(tables)
            )
            for job, tables in cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir"])
@pytest.mark.parametrize("job", REFERENCE_SQL, ids=lambda job: job.__name__)
def test_job_matches_reference_sql(comparisons, job, tables):
    comparisons[job, tables].result()
