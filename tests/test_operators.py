"""Test joins, row numbering, sampling and the similarity join against naive equivalents."""

import re
from collections import Counter, defaultdict
from itertools import combinations
from random import Random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from newsgauge.operators import joins
from newsgauge.operators.columns import rename_in_order
from newsgauge.operators.ranking import number_rows
from newsgauge.operators.sampling import sample_per_group
from newsgauge.operators.similarity import merge_equivalent_items, find_similar_sets
from newsgauge.plans import previews
from newsgauge.plans import sql as plan_sql
from newsgauge.quality.late_mentions import recover_late_mentions
from newsgauge.quality.sql import RECOVERED_MENTIONS
from newsgauge.reports.outlets import outlet_overlap_pairs
from tests.compare import (
    assert_matches_sql,
    assert_same_rows,
    get_physical_plan,
    watching_writes,
)
from tests.tables import mention, write_input_tables


@pytest.fixture
def shuffled_joins(settings):
    """Disable automatic broadcast joins and AQE shuffle partition coalescing."""
    settings("spark.sql.autoBroadcastJoinThreshold", "-1")
    settings("spark.sql.adaptive.coalescePartitions.enabled", "false")


def make_skewed_df(spark, hot_key: int, value_col: str):
    """Build 30,000 rows where a third are duplicates under one hot key and some have a null key."""
    is_hot = "id % 3 = 0"
    return spark.range(30_000, numPartitions=40).selectExpr(
        f"if({is_hot}, {hot_key}, if(id % 101 = 0, NULL, id)) AS k",
        f"if({is_hot}, 0, id) AS {value_col}",
    )


def largest_task_share(df) -> float:
    partition_sizes = [
        row[1] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_join_matches_unsalted_join(spark, shuffled_joins, how):
    left = make_skewed_df(spark, 7, "x")
    right = spark.range(9000).selectExpr("nullif(id div 2, 5) AS k", "id AS y")
    salted_df = joins.skew_join(left, right, ["k"], how)
    assert "left_salt" in get_physical_plan(salted_df)
    assert_same_rows(salted_df, left.join(right, "k", how).collect())


def test_skew_join_distributes_duplicate_rows_on_both_sides(spark, shuffled_joins):
    left = make_skewed_df(spark, 7, "x")
    right = make_skewed_df(spark, 8, "y")
    unsalted_df = left.join(right, "k")
    salted_df = joins.skew_join(left, right, ["k"], both_skewed=True)
    assert_same_rows(salted_df, unsalted_df.collect())
    assert largest_task_share(salted_df) < 0.25 < largest_task_share(unsalted_df)


def test_find_hot_keys_returns_all_keys_above_threshold(
    spark, shuffled_joins, settings
):
    settings("spark.sql.shuffle.partitions", "200")
    assert (
        len(
            joins.find_hot_keys(
                spark.range(3_000_000).selectExpr("id % 300 AS k"), ["k"]
            )
        )
        == 300
    )


def test_skew_join_rejects_salting_both_sides_of_outer_join(spark):
    df = spark.range(3)
    with pytest.raises(ValueError, match="cannot be salted"):
        joins.skew_join(df, df, ["id"], "left", both_skewed=True)


def test_lookup_join_broadcasts_only_small_tables(spark, shuffled_joins):
    df = make_skewed_df(spark, 7, "x")
    small_df, large_df = (
        spark.range(n).toDF("k") for n in (30_000, joins.LOOKUP_BYTES // 4)
    )
    assert "BroadcastHashJoin" in get_physical_plan(
        joins.lookup_join(df, small_df, "k")
    )
    large_join_df = joins.lookup_join(df, large_df, "k")
    assert "Broadcast" not in get_physical_plan(large_join_df)
    assert large_join_df.count() == df.dropna().count()


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        pytest.param(previews.labelled_pairs, plan_sql.ALL_WIDE_ROWS, id="wide rows"),
        pytest.param(previews.keyed_facts, plan_sql.KEYED_FACTS, id="keyed facts"),
        pytest.param(recover_late_mentions, RECOVERED_MENTIONS, id="late mentions"),
    ],
)
def test_jobs_match_reference_sql_when_every_join_is_salted(
    spark, odd_dir, shuffled_joins, monkeypatch, job, sql
):
    monkeypatch.setattr(joins, "LOOKUP_BYTES", 0)
    monkeypatch.setattr(joins, "SAMPLE_FRACTION", 1.0)
    result_df = job(spark, odd_dir)
    assert "left_salt" in get_physical_plan(result_df)
    assert_matches_sql(result_df, odd_dir, sql)


def test_null_safe_anti_join_treats_nulls_as_equal(spark):
    def make_df(a, b):
        return spark.createDataFrame(pa.table({"a": a, "b": b}))

    left = make_df([1, 1, None, 2], [None, 1, None, 2])
    right = make_df([1, 1, None, 3], [None, None, None, 3])
    assert_same_rows(
        joins.null_safe_anti_join(left, right, ["a", "b"]), [(1, 1), (2, 2)]
    )


def test_row_numbers_are_contiguous_and_independent_of_partitioning(spark):
    codes_df = spark.range(2000).selectExpr("string(id) AS code")
    key_by_code = dict(number_rows(codes_df, "code", "key", first=2**40).collect())
    assert sorted(key_by_code.values()) == list(range(2**40, 2**40 + 2000))
    assert (
        dict(number_rows(codes_df.repartition(5), "code", "key", 2**40).collect())
        == key_by_code
    )


def test_renames_apply_in_order_and_require_equal_length_lists(spark):
    df = spark.range(1).selectExpr("id AS a", "id AS b")
    assert rename_in_order(df, ["a", "x", "absent"], ["x", "y", "z"]).columns == [
        "y",
        "b",
    ]
    with pytest.raises(ValueError):
        rename_in_order(df, ["a", "b"], ["x"])


def test_samples_have_exact_size_and_are_uniform_and_reproducible(spark):
    df = spark.range(20_030).selectExpr(
        "if(id < 20000, 'large', 'small') AS kind", "id"
    )

    def draw_sample(seed: int) -> list:
        return sorted(sample_per_group(df, "kind", 400, seed).collect())

    sample = draw_sample(1)
    assert Counter((row.kind, row.n_rows) for row in set(sample)) == {
        ("large", 20_000): 400,
        ("small", 30): 30,
    }
    quartile_counts = Counter(row.id // 5000 for row in sample if row.kind == "large")
    assert all(65 < quartile_counts[quartile] < 135 for quartile in range(4))
    assert draw_sample(1) == sample != draw_sample(2)


@pytest.mark.parametrize(
    ("min_shared", "min_percent", "common_above"), [(3, 10, 4), (1, 35, 0), (6, 0, 4)]
)
def test_find_similar_sets_matches_brute_force(
    spark, min_shared, min_percent, common_above
):
    rng = Random(min_percent)
    sets = defaultdict(set)
    for item in range(400):
        n_owners = rng.choice([1, 2, 2, 3, 4, 6, 12, 25]) if item > 3 else 80
        for owner in rng.sample(range(rng.randint(n_owners, 80)), n_owners):
            sets[owner].add(item)
    expected = [
        (a, b, len(sets[a]), len(sets[b]), n_shared)
        for a, b in combinations(sorted(sets), 2)
        if (n_shared := len(sets[a] & sets[b])) >= min_shared
        and 100 * n_shared >= min_percent * len(sets[a] | sets[b])
    ]
    memberships = [
        {"owner": owner, "item": item} for owner in sets for item in sets[owner]
    ]
    df = spark.createDataFrame(pa.Table.from_pylist(memberships))
    assert expected
    assert_same_rows(
        find_similar_sets(df, min_shared, min_percent, common_above), expected
    )


def test_frequent_items_with_identical_owners_are_merged_before_pairing(spark):
    df = spark.range(200 * 500).selectExpr("id % 200 AS owner", "id div 200 AS item")
    assert_same_rows(
        merge_equivalent_items(df).select("owner", "weight"),
        [(n, 500) for n in range(200)],
    )
    assert (
        find_similar_sets(df, 3, 10).filter("n_shared = 500").count() == 200 * 199 // 2
    )


def test_candidate_verification_is_salted_for_skewed_owner(
    spark, shuffled_joins, monkeypatch
):
    monkeypatch.setattr(joins, "SAMPLE_FRACTION", 1.0)
    other_owners = "if(id % 2 = 0, 1, 2), 3 + id % 700, 1000 + id % 701"
    df = spark.range(6000).selectExpr(
        f"explode(array(0, {other_owners})) AS owner", "id AS item"
    )
    pairs_df = find_similar_sets(df, 3, 10, common_above=2)
    assert "hashpartitioning(owner#, left_salt#" in re.sub(
        r"#\w+", "#", get_physical_plan(pairs_df)
    )
    assert_same_rows(pairs_df, [(0, 1, 6000, 3000, 3000), (0, 2, 6000, 3000, 3000)])


def test_rare_item_join_shuffles_numeric_ids_without_replication(spark, monkeypatch):
    join_inputs = []

    def spy_skew_join(left, right, keys, *args):
        join_inputs.extend([left, right] if "band" in keys else [])
        return joins.skew_join(left, right, keys, *args)

    monkeypatch.setattr("newsgauge.operators.similarity.skew_join", spy_skew_join)
    owners_expr = "explode(array('small ' || id % 5, 'large ' || id div 5)) AS owner"
    find_similar_sets(
        spark.range(20).selectExpr(owners_expr, "string(id) AS item"), 1, 10
    )
    assert [df.count() for df in join_inputs] == [40, 40]
    assert "string" not in {dtype for df in join_inputs for _, dtype in df.dtypes}


def test_merge_equivalent_items_uses_two_shuffles(spark, shuffled_joins):
    df = spark.range(100).selectExpr("id % 7 AS owner", "id % 30 AS item").distinct()
    plans = []
    with watching_writes(
        lambda written_df: plans.append(get_physical_plan(written_df))
    ):
        merge_equivalent_items(df)
    assert "".join(plans).count("hashpartitioning(") == 2


def test_outlet_overlap_ignores_nulls_blanks_and_duplicates(spark, tmp_path):
    names = ["b.example", " B.Example ", "a.example", None, "", " "]
    mentions = [
        mention(id_, newsource=name) for id_ in ("1", "01", "", None) for name in names
    ]
    input_dir = write_input_tables(tmp_path)
    assert outlet_overlap_pairs(spark, input_dir).isEmpty()
    write_input_tables(
        tmp_path, mention_feed=[*mentions * 2, mention("2", newsource="a.example")]
    )
    expected = [("a.example", "b.example", 4, 3, 3, 0.75)]
    assert_same_rows(outlet_overlap_pairs(spark, input_dir), expected)
