"""Tests for physical plan properties that query results alone cannot verify."""

from __future__ import annotations

import re

import pytest
from pyspark.sql.functions import avg

from reelyard.operators.genre_ratings import genre_ratings
from reelyard.operators.propagation import RatingGraph
from reelyard.plans.build import build_all_genres, read_genre
from reelyard.plans.ingest import ingest_ratings
from reelyard.plans.queries import upsert_ratings
from reelyard.plans.source_tables import BUILD_SOURCES
from reelyard.reports import queries as reports
from reelyard.reports.dashboards import running_average
from reelyard.session import materialize
from reelyard.sources.datasets import load_all


@pytest.fixture
def plan_of(capsys):
    def explain(df, mode="simple"):
        df.explain(mode)
        return capsys.readouterr().out

    return explain


def find_rating_scan_stage(plan):
    [stage] = [
        stage
        for stage in plan.split("Exchange")
        if re.search(r"FileScan.*,rating#", stage)
    ]
    return stage


def test_genre_query_prunes_rating_columns_and_aggregates_before_shuffle(
    spark, data_dir, plan_of
):
    df = genre_ratings(*load_all(spark, data_dir, "movies", "ratings"), "Sci-Fi")
    assert "ReadSchema: struct<movie_id:bigint,rating:double>" in plan_of(
        df, "formatted"
    )
    assert "partial_sum(rating#" in find_rating_scan_stage(plan_of(df))


@pytest.mark.parametrize("report", [genre_ratings, running_average])
def test_genre_semi_join_runs_before_partial_aggregation(
    spark, data_dir, plan_of, report
):
    stage = find_rating_scan_stage(
        plan_of(report(*load_all(spark, data_dir, "movies", "ratings"), "Sci-Fi"))
    )
    assert re.search(r"partial_sum\(rating#.*LeftSemi.*FileScan", stage, re.DOTALL)


def test_text_tables_split_each_line_once_and_stay_in_the_jvm(sample_lake, plan_of):
    BUILD_SOURCES.register(sample_lake)
    plan = plan_of(
        sample_lake.table("movies")
        .filter("genres > ''")
        .join(sample_lake.table("ratings"), "movie_id")
    )
    assert plan.count("split(") == 2
    assert not re.search("Python|Arrow|Window", plan)


def test_build_pipeline_scans_ratings_once_and_passes_no_text_to_python_udfs(
    sample_lake, plan_of
):
    plan = plan_of(
        genre_ratings(*BUILD_SOURCES.read(sample_lake), "Sci-Fi"), "formatted"
    )
    assert len(re.findall(r"Location: .*/ratings\]", plan)) == 1
    udf_calls = re.findall(r"_starts_of_runs\(.*", plan)
    assert udf_calls and not any("value#" in call for call in udf_calls)


def test_bucketed_table_is_read_without_shuffle(
    spark, data_dir, large_scale_plans, plan_of
):
    plan = plan_of(upsert_ratings(spark, data_dir))
    assert "LeftAnti" in plan and "Exchange" not in plan


def test_graph_iteration_shuffles_only_values_and_unpersists_cache(spark, plan_of):
    graph = RatingGraph(
        materialize(
            spark.range(100).selectExpr("id % 7 AS user_id", "id % 11 AS movie_id")
        )
    )
    plans = []
    cached_before = len(spark.sparkContext._jsc.getPersistentRDDs())

    def propagate(movie_values):
        user_values = graph.to_users(movie_values).agg(avg("value").alias("value"))
        next_movie_values = graph.to_films(user_values).agg(avg("value").alias("value"))
        plans.append(plan_of(next_movie_values))
        return next_movie_values

    graph.iterate(
        spark.range(11).selectExpr("id AS movie_id", "1.0D AS value"),
        propagate,
        times=1,
    )
    # One shuffle each for the initial values, the per-user partial sums and the per-movie partial sums.
    assert plans[0].count("ENSURE_REQUIREMENTS") == 3
    assert len(spark.sparkContext._jsc.getPersistentRDDs()) <= cached_before


def test_genre_and_year_filters_use_partition_pruning(
    spark, sample_lake, data_dir, plan_of
):
    build_all_genres(sample_lake, *load_all(spark, data_dir, "movies", "ratings"))
    assert re.search(
        r"PartitionFilters:.*= war",
        plan_of(read_genre(sample_lake, "War"), "formatted"),
    )
    single_year_df = ingest_ratings(sample_lake).accepted.filter("rating_year = 2001")
    assert re.search(
        r"PartitionFilters:.*= ok.*= 2001", plan_of(single_year_df, "formatted")
    )


@pytest.mark.parametrize(
    "query",
    [
        query
        for name, query in vars(reports).items()
        if re.match("(audit|top|movie|compare|reconcile|genre)_", name)
    ],
    ids=lambda query: query.__name__,
)
def test_reports_do_not_force_broadcast_cross_join_or_single_partition(
    spark, odd_dir, large_scale_plans, plan_of, query
):
    assert not re.search(
        "Broadcast|Cartesian|SinglePartition|Python", plan_of(query(spark, odd_dir))
    )
