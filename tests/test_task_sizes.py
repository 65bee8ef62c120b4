"""Tests that shuffle partition counts scale with row count, keeping task size fixed and results unchanged."""

from __future__ import annotations

import re

import pytest

from reelyard.lake import NotStoredError
from reelyard.models.offsets import aggregate_pair_totals
from reelyard.models.retraining import ModelRetrainer
from reelyard.models.segments import build_taste_profiles
from reelyard.reports import dashboards, features, queries, queries_sql
from reelyard.session import materialize, settings
from reelyard.sources.datasets import load_all
from tests.compare import assert_matches_sql

ROWS_PER_TASK = 100


@pytest.fixture(autouse=True)
def small_tasks(spark, large_scale_plans):
    with settings(spark, {"spark.reelyard.taskRows": str(ROWS_PER_TASK)}):
        yield


@pytest.fixture
def tasks_by(capsys):
    """Return a function that extracts the partition counts of a plan's shuffles whose key includes a column."""

    def get_partition_counts(column, df):
        df.explain()
        matches = re.findall(
            rf"Exchange \w+\(.*{column}#.*, (\d+)\), [A-Z]", capsys.readouterr().out
        )
        return set(map(int, matches))

    return get_partition_counts


@pytest.fixture
def movies(spark):
    return spark.range(101).selectExpr(
        "id AS movie_id", "'A (2000)' AS title", "'Comedy|Sci-Fi' AS genres"
    )


def make_ratings_for_tasks(spark, num_tasks):
    """Generate enough synthetic ratings, ten per user, to fill ``num_tasks`` tasks."""
    rated_at = "make_timestamp_ntz(2010 + id % 3, 1, 1, 0, 0, 0) AS rated_at"
    columns = (
        "id DIV 10 AS user_id",
        "id % 101 AS movie_id",
        "double(1 + id % 5) AS rating",
        rated_at,
    )
    return materialize(spark.range(num_tasks * ROWS_PER_TASK).selectExpr(*columns))


@pytest.mark.parametrize("tasks", [10, 30])
def test_cohort_shuffle_partitions_scale_with_row_count(spark, movies, tasks_by, tasks):
    cohorts_df = dashboards.cohort_retention(
        movies, make_ratings_for_tasks(spark, tasks)
    )
    assert tasks_by("user_id", cohorts_df) == {tasks}
    assert max(tasks_by("movie_id", cohorts_df)) == tasks


def test_cohort_results_on_edge_case_data_are_independent_of_task_size(spark, odd_dir):
    assert_matches_sql(
        queries.genre_cohort_retention(spark, odd_dir),
        queries_sql.GENRE_COHORT_RETENTION,
        odd_dir,
    )


def test_user_feature_shuffle_partitions_scale_with_row_count(
    spark, movies, tasks_by, odd_dir
):
    assert tasks_by(
        "user_id",
        features.user_genre_features(movies, make_ratings_for_tasks(spark, 30)),
    ) == {30}
    exported_df = queries.export_user_genre_features(spark, odd_dir)
    assert_matches_sql(exported_df, queries_sql.EXPORT_USER_GENRE_FEATURES, odd_dir)


def test_training_example_bucket_count_scales_with_seed_data(spark, lake, tasks_by):
    ratings_df = make_ratings_for_tasks(spark, 12)
    assert tasks_by("user_id", aggregate_pair_totals(ratings_df)) == {12}
    updates_df = ratings_df.selectExpr(
        "user_id * 101 + movie_id AS update_id", "rated_at AS sent_at", "*"
    )
    with pytest.raises(NotStoredError):
        ModelRetrainer(lake).apply(updates_df)
    ModelRetrainer(lake).seed(ratings_df)
    assert len(lake.table("rating_model_examples").inputFiles()) == 12

    ModelRetrainer(lake).apply(updates_df)
    assert lake.table("rating_model_examples").groupBy(
        "rating_count"
    ).count().collect() == [(2, 12 * ROWS_PER_TASK)]


def test_taste_profile_shuffle_partitions_scale_with_row_count(spark, movies, tasks_by):
    profiles_df = build_taste_profiles(movies, make_ratings_for_tasks(spark, 30))
    assert tasks_by("user_id", profiles_df) == {30}
    assert sorted(profiles_df.collect()) == [
        (user_id, 10, {"Comedy": 1.0, "Sci-Fi": 1.0}) for user_id in range(300)
    ]


def test_point_in_time_feature_shuffle_partitions_scale_with_row_count(
    spark, tasks_by, odd_dir
):
    ratings_df, tags_df = load_all(spark, odd_dir, "ratings", "movie_tags")
    assert tasks_by(
        "_range",
        features.point_in_time_features(
            make_ratings_for_tasks(spark, 12), tags_df.limit(0)
        ),
    ) == {12}
    features_df = features.point_in_time_features(ratings_df, tags_df)
    assert_matches_sql(features_df, queries_sql.EXPORT_POINT_IN_TIME_FEATURES, odd_dir)


def test_genre_comparison_shuffle_partitions_scale_even_with_broadcast_join(
    spark, movies, tasks_by, odd_dir
):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "4k"}):
        comparison_df = dashboards.compare_genres(
            movies, make_ratings_for_tasks(spark, 30), scifi="Sci-Fi", comedy="Comedy"
        )
        assert tasks_by("user_id", comparison_df) == {30}
    assert_matches_sql(
        queries.compare_scifi_comedy(spark, odd_dir),
        queries_sql.COMPARE_SCIFI_COMEDY,
        odd_dir,
    )
