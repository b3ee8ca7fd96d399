"""Tests for the models: deterministic output columns, held-out accuracy and data leakage."""

import math
from collections import Counter, defaultdict
from datetime import date
from decimal import Decimal

import numpy as np
import pandas as pd
import pytest

from newsgauge.model import EVENT_CLASS, LOCATION
from newsgauge.models.coverage import predict_wide_coverage
from newsgauge.models.forecast import forecast_country_stability
from newsgauge.models.imputation import impute_missing_country
from newsgauge.models.peers import cluster_country_profiles
from newsgauge.operators.sql import COUNTRY, OUTLET, WITH_FACTS
from tests.compare import assert_matches_sql, assert_same_rows, query
from tests.odd_tables import generate_edge_case_tables
from tests.tables import (
    event,
    fact,
    mention,
    make_dimension_members,
    write_input_tables,
)

DAYS_TO_FORECAST = f"""{WITH_FACTS}
SELECT cntrycd, event_date, n AS n_rows, mean AS actual, baseline
FROM days JOIN (SELECT cntrycd, avg(rating) AS baseline FROM rated
                WHERE event_date < '2019-04-01' GROUP BY 1) USING (cntrycd)
WHERE event_date >= '2019-04-01'
"""
EVENTS = f"""
(SELECT globaleventid, min(file_ts) < '2019-02-01' AS early, min({COUNTRY}) AS known_country
 FROM event_feed WHERE globaleventid IS NOT NULL GROUP BY 1)
"""
EVENTS_TO_SCORE = f"""
SELECT globaleventid, count(DISTINCT {OUTLET}) >= 5 AS is_wide
FROM {EVENTS} LEFT JOIN mention_feed USING (globaleventid) WHERE NOT early GROUP BY 1
"""
EVENTS_TO_PLACE = f"""
SELECT globaleventid, known_country FROM {EVENTS} WHERE NOT early OR known_country IS NULL
"""


def test_forecast_outperforms_training_mean_baseline(spark, large_dir):
    result_df = forecast_country_stability(spark, large_dir)
    assert_matches_sql(result_df.drop("forecast"), large_dir, DAYS_TO_FORECAST)
    rows = result_df.collect()
    forecast_error, baseline_error = (
        sum(row.n_rows * (row[prediction_col] - row.actual) ** 2 for row in rows)
        for prediction_col in ("forecast", "baseline")
    )
    assert len(rows) > 2000 and forecast_error < 0.95 * baseline_error


def test_forecast_learns_alternating_ratings_from_ten_training_days(spark, tmp_path):
    days = [*range(20190322, 20190332), 20190401, 20190402]
    facts = [
        fact(100 * day_index + event_index, day, "-5.0" if day_index % 2 else "5.0")
        for day_index, day in enumerate(days)
        for event_index in range(20)
    ]
    input_dir = write_input_tables(
        tmp_path, event_fact=facts, **make_dimension_members()
    )
    rows = forecast_country_stability(spark, input_dir).collect()
    assert len(rows) == 2 and all(abs(row.forecast - row.actual) < 2 for row in rows)
    one_day_rows = forecast_country_stability(
        spark, input_dir, date(2019, 3, 23)
    ).collect()
    assert len(one_day_rows) == 11 and all(
        math.isfinite(row.forecast) for row in one_day_rows
    )


def test_forecast_does_not_leak_same_day_or_future_data(spark, odd_dir, tmp_path):
    tables = generate_edge_case_tables()
    future_facts = [row for row in tables["event_fact"] if row["date_key"] >= 20190410]
    tables["event_fact"] += [
        {**row, "goldstein_scale": Decimal("-9.9")} for row in future_facts
    ]

    def collect_forecasts(input_dir: str) -> list[tuple]:
        result_df = forecast_country_stability(spark, input_dir)
        assert_matches_sql(result_df.drop("forecast"), input_dir, DAYS_TO_FORECAST)
        rows = result_df.select("cntrycd", "event_date", "forecast").collect()
        assert all(math.isfinite(row.forecast) for row in rows)
        return [row for row in rows if row.event_date <= date(2019, 4, 10)]

    expected = collect_forecasts(odd_dir)
    assert date(2019, 4, 10) in {row.event_date for row in expected}
    assert_same_rows(
        collect_forecasts(write_input_tables(tmp_path, **tables)), expected
    )


@pytest.mark.parametrize(
    ("name", "least_area"), [("large_dir", 0.65), ("sample_dir", 0.6)]
)
def test_wide_coverage_auc_is_better_than_chance(spark, request, name, least_area):
    input_dir = request.getfixturevalue(name)
    result_df = predict_wide_coverage(spark, input_dir)
    assert_matches_sql(result_df.drop("probability"), input_dir, EVENTS_TO_SCORE)
    scored_pdf = result_df.toArrow().to_pandas()
    assert scored_pdf.probability.between(0, 1).all()
    n_positive = scored_pdf.is_wide.sum()
    n_negative = (~scored_pdf.is_wide).sum()
    rank_sum = scored_pdf.probability.rank()[scored_pdf.is_wide].sum()
    roc_auc = (rank_sum - n_positive * (n_positive + 1) / 2) / (n_positive * n_negative)
    assert roc_auc > least_area


def test_coverage_prediction_uses_only_first_delivery(spark, tmp_path):
    training_ts = "2019-01-20 10:00"
    events = [
        *(event(f"wide {i}", training_ts, numsources="6") for i in range(20)),
        *(event(f"narrow {i}", training_ts, numsources="1") for i in range(20)),
        event("promising", numsources="6"),
        event("modest", numsources="1"),
        event("surprise", numsources="1"),
        event("surprise", "2019-02-06 10:00", numsources="6"),
    ]
    wide_ids = ["surprise", *(f"wide {i}" for i in range(20))]
    mentions = [
        mention(event_id, newsource=outlet)
        for event_id in wide_ids
        for outlet in "abcde"
    ]
    input_dir = write_input_tables(tmp_path, event_feed=events, mention_feed=mentions)
    modest, promising, surprise = sorted(
        predict_wide_coverage(spark, input_dir).collect()
    )
    assert (modest.is_wide, promising.is_wide, surprise.is_wide) == (False, False, True)
    assert (
        surprise.probability == modest.probability < 0.2 and promising.probability > 0.8
    )


def test_country_imputation_outperforms_majority_class_baseline(spark, large_dir):
    result_df = impute_missing_country(spark, large_dir)
    assert_matches_sql(result_df.drop("predicted_country"), large_dir, EVENTS_TO_PLACE)
    training_rows = query(large_dir, f"SELECT known_country FROM {EVENTS} WHERE early")
    label_counts = Counter(country for (country,) in training_rows if country)
    rows = result_df.collect()
    assert {row.predicted_country for row in rows} <= set(label_counts)
    held_out = [row for row in rows if row.known_country]
    model_correct = sum(row.predicted_country == row.known_country for row in held_out)
    baseline_correct = sum(
        row.known_country == label_counts.most_common(1)[0][0] for row in held_out
    )
    assert (model_correct - baseline_correct) / len(held_out) > 0.3


def test_all_edge_case_events_get_a_prediction(spark, odd_dir):
    sql_by_job = {
        predict_wide_coverage: EVENTS_TO_SCORE,
        impute_missing_country: EVENTS_TO_PLACE,
    }
    for job, sql in sql_by_job.items():
        df = job(spark, odd_dir)
        prediction_col = df.columns[-1]
        assert_matches_sql(
            df.dropna(subset=[prediction_col]).drop(prediction_col), odd_dir, sql
        )


def test_imputation_uses_names_and_outlets_without_label_leakage(spark, tmp_path):
    training_ts = "2019-01-20 10:00"
    events = [
        *(event(f"a{i}", training_ts, actorname="NORTH BANK") for i in range(3)),
        event("b", training_ts, actorname="SOUTH FLEET", cntrycd="BBB"),
        event("c", training_ts, actorname=None, cntrycd=None, actor2countrycode="CCC"),
        event("by name", actorname=None, actor2name=" South Fléet", cntrycd="ZZZ"),
        event("by outlet", training_ts, actorname="STRANGER", cntrycd=None),
        event("no clue", actorname=None, cntrycd="BBB"),
    ]
    mentions = [
        mention("c", newsource="c.example"),
        mention("by outlet", newsource="C.example"),
    ]
    input_dir = write_input_tables(tmp_path, event_feed=events, mention_feed=mentions)
    assert_same_rows(
        impute_missing_country(spark, input_dir),
        [
            ("by name", "ZZZ", "BBB"),
            ("by outlet", None, "CCC"),
            ("no clue", "BBB", "AAA"),
        ],
    )


def test_predictions_are_neutral_without_training_data(spark, tmp_path):
    input_dir = write_input_tables(tmp_path, event_feed=[event("1")])
    assert_same_rows(predict_wide_coverage(spark, input_dir), [("1", False, 0.5)])
    assert_same_rows(impute_missing_country(spark, input_dir), [("1", "AAA", None)])


@pytest.mark.parametrize(
    ("name", "most_left"), [("large_dir", 0.7), ("sample_dir", 1.0)]
)
def test_country_clusters_converge_with_low_inertia(spark, request, name, most_left):
    input_dir = request.getfixturevalue(name)
    counts = defaultdict(dict)
    for country, event_type, n in query(
        input_dir,
        f"""{WITH_FACTS} SELECT cntrycd, evntypcd, count(*)
            FROM placed JOIN evntclass_dim USING (evntcls_key)
            WHERE evntypcd IS NOT NULL GROUP BY ALL""",
    ):
        counts[event_type][country] = n
    counts = pd.DataFrame(counts).fillna(0).sort_index()
    profiles = counts.div(counts.sum(axis=1), axis=0)
    result_pdf = cluster_country_profiles(spark, input_dir).toArrow().to_pandas()
    result_pdf = result_pdf.set_index("cntrycd").sort_index()

    assert result_pdf.n_rows.to_dict() == counts.sum(axis=1).to_dict()
    assert set(result_pdf.cluster_id) == set(range(5))
    centroids = profiles.groupby(result_pdf.cluster_id).mean().to_numpy()
    distances = np.linalg.norm(profiles.to_numpy()[:, None] - centroids, axis=2)
    assigned_dist = distances[np.arange(len(result_pdf)), result_pdf.cluster_id]
    assert np.allclose(result_pdf.distance, assigned_dist, rtol=0, atol=1e-12)
    assert (assigned_dist <= distances.min(axis=1) + 1e-9).all()
    assert (assigned_dist**2).sum() <= most_left * (
        (profiles - profiles.mean()) ** 2
    ).to_numpy().sum()


def test_clustering_recovers_synthetic_peer_groups(spark, tmp_path):
    members = make_dimension_members()
    members[LOCATION.stored.name] = [
        {LOCATION.key: n, "cntrycd": f"C{n}"} for n in range(9)
    ]
    members[EVENT_CLASS.stored.name].append(
        {EVENT_CLASS.key: 9, "evntcd": "without a type"}
    )
    facts = [
        fact(evntloc_key=country, evntcls_key=event_class, rating=None)
        for country in range(10)
        for event_class in (
            *[country % 3] * (20 + country),
            0,
            1,
            2,
            *[9] * country,
            99,
        )
    ]
    input_dir = write_input_tables(tmp_path, event_fact=facts, **members)
    rows = sorted(cluster_country_profiles(spark, input_dir, n_clusters=3).collect())
    cluster_ids = [row.cluster_id for row in rows]
    assert sorted(cluster_ids[:3]) == [0, 1, 2] and cluster_ids == cluster_ids[:3] * 3


def test_each_distinct_profile_gets_own_cluster_when_fewer_than_k(spark, tmp_path):
    facts = [
        fact(evntloc_key=0),
        *[fact(evntloc_key=1)] * 2,
        fact(evntloc_key=2, evntcls_key=1),
    ]
    input_dir = write_input_tables(
        tmp_path, event_fact=facts, **make_dimension_members()
    )
    first, second, third = sorted(cluster_country_profiles(spark, input_dir).collect())
    assert first.cluster_id == second.cluster_id == 1 - third.cluster_id
    assert first.distance == second.distance == third.distance == 0
