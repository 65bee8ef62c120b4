"""Tests comparing the distributed operators with brute-force results on skewed input."""

from __future__ import annotations

import random
from collections import Counter
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import create_map, desc, lit, spark_partition_id

from reelyard.operators.as_of import state_as_of
from reelyard.operators.components import connected_components
from reelyard.operators.frequent import frequent_values
from reelyard.operators.neighbours import find_similar_films, pair_block_lists
from reelyard.operators.prefilter import bloom_semi_join
from reelyard.operators.queries import genre_ratings_quoted, genre_ratings_sorted
from reelyard.operators.ranking import global_rank
from reelyard.operators.running import add_exclusive_running_sums
from reelyard.operators.skew import HotKeys, join_many_to_many, join_skewed
from reelyard.plans.queries import genre_ratings_varchar
from reelyard.session import TASK_ROWS_SETTING, settings, create_small_df
from tests.compare import assert_same_rows


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame where a third of the rows are identical and another third have a null key."""
    key_expr = "CASE id % 3 WHEN 0 THEN 1 WHEN 1 THEN id % 500 END AS k"
    return spark.range(0, 9000, numPartitions=16).selectExpr(
        key_expr, "IF(id % 3 = 0, 0, id) AS v"
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, skewed, large_scale_plans, how):
    rows = [(1, "a"), (1, "b"), (None, "c"), *((k, "d") for k in range(2, 300))]
    lookup_df = create_small_df(spark, rows, "k long, w string")
    assert_same_rows(
        join_skewed(skewed, lookup_df, "k", how), skewed.join(lookup_df, "k", how)
    )


def test_salted_join_rejects_join_type_that_duplicates_unmatched_lookup_rows(skewed):
    with pytest.raises(ValueError, match="unmatched lookup rows"):
        join_skewed(skewed, skewed, "k", "full")


def test_many_to_many_salted_join_matches_unsalted_join(
    spark, skewed, large_scale_plans
):
    right_df = spark.range(0, 120, numPartitions=4).selectExpr(
        "IF(id % 2 = 0, 1, IF(id % 3 = 0, 4, id)) AS k", "id AS w"
    )
    checksum_exprs = ["count(*)", "sum(hash(k, v, w))"]
    result = join_many_to_many(skewed, right_df, "k")
    expected = skewed.join(right_df, "k")
    assert_same_rows(
        result.selectExpr(*checksum_exprs), expected.selectExpr(*checksum_exprs)
    )


def test_salting_spreads_hot_keys_with_identical_rows(skewed, large_scale_plans):
    hot_keys = HotKeys.find(skewed, "k")
    assert len(hot_keys.slices) == 2
    assert (
        hot_keys.spread(skewed)
        .groupBy(*hot_keys.join_columns)
        .count()
        .agg(F.max("count"))
        .first()[0]
        < 9000 / 6
    )


def test_rows_with_unhashable_columns_can_be_salted(spark, skewed, large_scale_plans):
    map_df = skewed.withColumn("m", create_map(lit("v"), "v"))
    assert join_skewed(map_df, spark.range(500).toDF("k"), "k").count() == 6000


def test_state_as_of_matches_brute_force(spark):
    rng = random.Random(4)

    def sample_key_and_time():
        return rng.choice([1, 1, 2, 3]), datetime(2025, 1, 1) + timedelta(
            minutes=rng.randrange(120)
        )

    lookups = [sample_key_and_time() for _ in range(200)]
    changes = [(*sample_key_and_time(), rng.randrange(99)) for _ in range(50)]
    expected = []
    for key, as_of in set(lookups):
        prior_changes = [
            (ts, state)
            for change_key, ts, state in changes
            if change_key == key and ts <= as_of
        ]
        expected.append((key, as_of, max(prior_changes)[1] if prior_changes else None))
    schema = "k int, t timestamp_ntz"
    input_dfs = create_small_df(spark, lookups, schema), create_small_df(
        spark, changes, f"{schema}, state int"
    )
    assert_same_rows(state_as_of(*input_dfs, "k", "t"), expected)


def test_global_rank_handles_ties_across_partitions(spark, large_scale_plans):
    rng = random.Random(3)
    values = [rng.choice([0, rng.randrange(200)]) for _ in range(900)]
    ranked_df = global_rank(
        create_small_df(spark, [(value,) for value in values], "v int"),
        [desc("v")],
        "rank",
    )
    assert_same_rows(
        ranked_df,
        [(1 + sum(other > value for other in values), value) for value in values],
    )


@pytest.mark.parametrize(
    "query", [genre_ratings_sorted, genre_ratings_quoted, genre_ratings_varchar]
)
def test_genre_reports_are_sorted_by_year_descending(
    spark, odd_dir, large_scale_plans, query
):
    keys = [(row.year, row.title) for row in query(spark, odd_dir).collect()]
    non_null_keys = [key for key in keys if key != (None, None)]
    by_title = sorted(non_null_keys, key=lambda key: key[1])
    assert len(non_null_keys) > 10
    assert keys[: len(non_null_keys)] == sorted(
        by_title, key=lambda key: key[0], reverse=True
    )


def test_connected_components_on_long_chain_star_and_small_graphs(
    spark, large_scale_plans
):
    chain = random.Random(5).sample(range(-100, 100), 200)
    components = [chain, list(range(1000, 1150)), [2**62, -(2**63)], [7000, 7001, 7002]]
    edges = [
        *zip(chain, chain[1:]),
        *((1075, node) for node in components[1]),
        *[(2**62, -(2**63))] * 2,
        *[(7000, 7001), (7001, 7002), (7002, 7000), (9000, 9000)],
    ]
    result = connected_components(create_small_df(spark, edges, "a long, b long"))
    assert_same_rows(
        result,
        [
            (node, min(component), len(component))
            for component in components
            for node in component
        ],
    )


@pytest.mark.parametrize(
    ("eager_users", "appetite", "work_per_tile"),
    [
        (0, 0, 10**6),
        (0, 0, 40),
        (1, 1, 300),
        (2, 1, 10**6),
        (2, 1, 300),
        (4, 0.6, 300),
        (9, 0.5, 300),
    ]
    + [(20, 0.95, 300)],
)
def test_neighbours_match_brute_force(
    spark, large_scale_plans, eager_users, appetite, work_per_tile
):
    rng = random.Random(11)
    liked_by = {
        movie * 10**10: set(rng.sample(range(80), rng.choice([0, 1, 2, 3, 6, 12])))
        for movie in range(-5, 55)
    }
    liked_by[0] = liked_by[10**10] = set(range(70))
    for movie in liked_by:
        liked_by[movie] = liked_by[movie] | {
            100 + user for user in range(eager_users) if rng.random() < appetite
        }
    expected = []
    for movie, users in liked_by.items():
        overlaps = [
            (other, len(users & other_users), len(users | other_users))
            for other, other_users in liked_by.items()
            if other != movie
        ]
        top_k = sorted(
            (-overlap / union_size, other, overlap)
            for other, overlap, union_size in overlaps
            if overlap >= 2
        )[:5]
        expected += [
            (movie, rank, other, overlap, -score)
            for rank, (score, other, overlap) in enumerate(top_k, start=1)
        ]
    likes = create_small_df(
        spark,
        [(user, movie) for movie in liked_by for user in liked_by[movie]],
        "user_id long, movie_id long",
    )
    assert_same_rows(find_similar_films(likes, work_per_tile=work_per_tile), expected)


@pytest.mark.parametrize(
    "order",
    [sorted, reversed, lambda values: random.Random(2).sample(values, len(values))],
)
def test_frequent_values_meet_error_bounds_for_any_input_order(spark, order):
    values = [
        value for value in range(6000) for _ in range(max(1, 3000 // (value + 1)))
    ]
    exact_counts = Counter(values)
    total = len(values)
    min_support = 0.02
    df = create_small_df(
        spark, [(value,) for value in [*order(values), None]], "v long"
    ).coalesce(2)
    estimates = {row.v: row for row in frequent_values(df, "v", min_support).collect()}
    assert {
        value
        for value, count in exact_counts.items()
        if count >= 1.1 * min_support * total
    } <= set(estimates)
    for value, row in estimates.items():
        assert row.total_count == total
        assert exact_counts[value] >= min_support * total
        assert 0 <= exact_counts[value] - row.approx_count < min_support * total / 10


def test_block_pairs_of_active_user_are_spread_across_partitions(
    spark, large_scale_plans
):
    columns = [
        "id % 2 AS user_id",
        "id AS movie_id",
        "2 AS fans",
        "0 AS mask",
        "99 AS slices",
    ]
    likes = spark.range(2_000).selectExpr(*columns)
    partition_counts = (
        pair_block_lists(likes, blocks=40)
        .groupBy("user_id", spark_partition_id())
        .count()
        .collect()
    )
    assert sum(row["count"] for row in partition_counts) == 2 * 40 * 40
    assert max(row["count"] for row in partition_counts) <= 40 * 40 / 3


def test_bloom_semi_join_has_no_false_negatives_and_few_false_positives(spark):
    keys_df = spark.range(0, 200_000, 10).selectExpr("int(id) AS k")
    matched_keys = {
        row.k
        for row in bloom_semi_join(
            spark.range(200_000).toDF("k"), keys_df, "k"
        ).collect()
    }
    assert matched_keys >= set(range(0, 200_000, 10)) and len(matched_keys) < 20_100


def test_running_sums_handle_range_boundaries_within_key_and_timestamp(
    spark, large_scale_plans
):
    rng = random.Random(7)
    start = datetime(2021, 3, 14, 2, 30)
    offsets_us = [rng.choice([5, rng.randint(0, 30)]) for _ in range(400)]
    events = [
        (
            rng.choice([1, 2, 2, 2, 2, 3]),
            start + timedelta(microseconds=n),
            rng.random(),
        )
        for n in offsets_us
    ]
    prior_values = [
        [value for k, t, value in events if k == key and t < time]
        for key, time, _ in events
    ]
    events_df = create_small_df(spark, events, "k bigint, t timestamp_ntz, v double")
    expected = [
        (*event, float(len(values)), float(sum(values)))
        for event, values in zip(events, prior_values)
    ]
    assert_same_rows(
        add_exclusive_running_sums(events_df, "k", "t", {"n": "1", "total": "v"}),
        expected,
    )
    with settings(spark, {TASK_ROWS_SETTING: "10"}):
        assert_same_rows(
            add_exclusive_running_sums(events_df, "k", "t", {"n": "1", "total": "v"}),
            expected,
        )
