"""Test cases the SQL comparisons omit: parameters, row order, exact zeros and physical plans."""

from datetime import date

import pytest

from newsgauge.model import DATE_DIM, Period
from newsgauge.reports import explore, outlets, stability, trends, volume
from newsgauge.reports import sql as report_sql
from tests.compare import assert_same_rows, get_physical_plan, query
from tests.tables import (
    append_rows,
    event,
    fact,
    mention,
    make_dimension_members,
    write_input_tables,
)


def test_sorted_reports_match_sql_row_order(spark, data_dir):
    for report, sql in {
        volume.event_types_by_country: report_sql.EVENT_TYPES_BY_COUNTRY,
        explore.sorted_mentions: report_sql.MENTIONS_BY_PLACE,
    }.items():
        assert list(map(tuple, report(spark, data_dir).collect())) == query(
            data_dir, sql
        )


def test_swapping_the_periods_negates_the_change(spark, sample_dir):
    march = Period.month(2019, 3)
    april = Period.month(2019, 4)
    forward_df = stability.stability_comparison(
        spark, sample_dir, "region", march, april
    )
    backward_df = stability.stability_comparison(
        spark, sample_dir, "region", april, march
    )
    expected_df = backward_df.selectExpr(
        "continent", "region", "n_b", "n_a", "avg_b", "avg_a", "-change"
    )
    assert forward_df.count() > 5
    assert_same_rows(forward_df, expected_df.collect())


def test_event_counts_aggregate_at_requested_granularity(spark, tmp_path):
    facts = [fact(1, 20190203), fact(1, 20190204), fact(2, 20190210, evntloc_key=1)]
    facts.append(fact(3, 20190301))
    input_dir = write_input_tables(
        tmp_path, event_fact=facts, **make_dimension_members()
    )

    def count_events(*levels: str):
        return volume.events_over_period(
            spark, input_dir, Period.month(2019, 2), *levels
        )

    assert_same_rows(count_events("year", "world", "all"), [(2019, 3, 2)])
    assert_same_rows(
        count_events("week", "world", "event"),
        [(date(2019, 1, 28), "010", 1, 1), (date(2019, 2, 4), "010", 2, 2)],
    )
    by_country = [(201902, "AAA", 2, 1), (201902, "BBB", 1, 1)]
    assert_same_rows(count_events("month", "country", "all"), by_country)
    with pytest.raises(ValueError, match="choose from world, continent"):
        count_events("day", "town", "all")


def test_equal_means_give_exact_zeros_and_null_correlation(spark, tmp_path):
    # With doubles, summing 0.1 a different number of times each day would give unequal means.
    constant = [
        fact(1, 20190100 + day, "0.1") for day in range(1, 13) for _ in range(day)
    ]
    varying = [
        fact(2, 20190100 + day, str(day % 4), evntloc_key=1) for day in range(1, 13)
    ]
    input_dir = write_input_tables(
        tmp_path, event_fact=constant + varying, **make_dimension_members()
    )

    def get_constant_country_row(report):
        return report(spark, input_dir).filter("cntrycd = 'AAA'").first()

    assert get_constant_country_row(trends.country_stability_trend).slope == 0
    assert get_constant_country_row(stability.rating_distribution).spread == 0
    assert get_constant_country_row(
        trends.stability_turning_point
    ).turning_date == date(2019, 1, 6)
    correlations_df = trends.country_stability_correlation(spark, input_dir)
    assert_same_rows(correlations_df, [("AAA", "BBB", 12, None)])


def test_ranking_compares_months_across_year_boundary(spark, tmp_path):
    facts = [
        fact(1, 20181205, "1"),
        fact(2, 20181205, "2", evntloc_key=1),
        fact(3, 20190105),
    ]
    input_dir = write_input_tables(
        tmp_path, event_fact=facts, **make_dimension_members()
    )
    period = Period(date(2018, 12, 1), date(2019, 1, 31))
    ranking_df = stability.country_stability_ranking(spark, input_dir, period)
    assert ranking_df.filter("year_month = 201901").first().places_gained == 1


def test_report_period_defaults_to_date_dimension_range(spark, tmp_path):
    facts = [fact(1, 20190205), fact(2, 20200205)]
    input_dir = write_input_tables(
        tmp_path, event_fact=facts, **make_dimension_members()
    )

    def get_report_months() -> list[int]:
        report_df = stability.rating_distribution(spark, input_dir)
        return sorted(row.year_month for row in report_df.collect())

    assert get_report_months() == [201902]
    append_rows(
        input_dir, DATE_DIM, [{"date": date(2019, 1, 1)}, {"date": date(2020, 12, 31)}]
    )
    assert get_report_months() == [201902, 202002]


def test_stability_by_continent_pushes_down_month_filter_and_shuffles_once(
    spark, sample_dir
):
    plan = get_physical_plan(
        stability.stability_by_continent(spark, sample_dir, 2019, 3)
    )
    assert (
        "GreaterThanOrEqual(date_key,20190301), LessThanOrEqual(date_key,20190331)"
        in plan
    )
    assert "evntname" not in plan and "BroadcastHashJoin" in plan
    assert plan.count("hashpartitioning") == 1


@pytest.mark.parametrize(
    "report", [volume.top_events_by_country, volume.top_actors_by_region]
)
def test_top_n_reports_apply_partial_limit_before_shuffle(spark, sample_dir, report):
    plan = get_physical_plan(report(spark, sample_dir))
    assert "WindowGroupLimit" in plan and ", Partial" in plan


def test_outlet_concentration_does_not_broadcast_events(spark, tmp_path):
    input_dir = write_input_tables(
        tmp_path, event_feed=map(event, "12"), mention_feed=map(mention, "1123")
    )
    report_df = outlets.outlet_concentration(spark, input_dir)
    assert_same_rows(report_df, [("AAA", 2, 1, 1.0, 1, "post.example")])
    assert "Broadcast" not in get_physical_plan(report_df)
