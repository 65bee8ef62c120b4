"""Test nearest neighbour search against a brute-force implementation."""

from __future__ import annotations

import math
import os

import numpy as np
import pytest

from reelyard.llm import nearest_neighbours as search
from reelyard.llm import queries
from reelyard.llm.datasets import load
from reelyard.llm.projected_index import (
    KdTree,
    ProjectedIndex,
    Projection,
    Regions,
    chi_square_quantile,
)
from tests.compare import assert_same_rows
from tests.llm.corpus import documents

SCHEMA = "vec_id bigint, embedding array<double>"


def brute_force_knn(vectors: dict[int, list[float]], query_ids, k: int) -> list[tuple]:
    rows = []
    for query_id in query_ids:
        candidate_ids = [
            vec_id
            for vec_id in vectors
            if vec_id != query_id and len(vectors[vec_id]) == len(vectors[query_id])
        ]
        nearest = sorted(
            (math.dist(vectors[query_id], vectors[vec_id]), vec_id)
            for vec_id in candidate_ids
        )[:k]
        rows += [
            (query_id, rank, vec_id, score)
            for rank, (score, vec_id) in enumerate(nearest, 1)
        ]
    return rows


def test_query_has_high_recall_and_exact_scores(spark):
    dataset_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    vectors = dict(
        load(spark, dataset_dir, "embeddings").select("vec_id", "embedding").collect()
    )
    expected = brute_force_knn(
        vectors, [vec_id for vec_id in vectors if vec_id % 100 == 0], 10
    )
    result_df = queries.nearest_embeddings(spark, dataset_dir)
    assert result_df.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "double"),
    ]
    actual = sorted(result_df.collect())
    assert [row[:2] for row in actual] == sorted(row[:2] for row in expected)
    exact_distances = [
        math.dist(vectors[row.query_id], vectors[row.vec_id]) for row in actual
    ]
    assert [row.score for row in actual] == pytest.approx(exact_distances, rel=1e-12)
    assert len(
        {row[::2] for row in actual} & {row[::2] for row in expected}
    ) >= 0.95 * len(expected)


@pytest.mark.parametrize(
    "sample_rows", [1, 1_000], ids=["one region in shards", "many regions"]
)
def test_many_duplicate_vectors_break_ties_by_lowest_id(
    spark, large_scale_plans, monkeypatch, sample_rows
):
    monkeypatch.setattr(search, "_MAX_COMPONENTS", 800)
    rng = np.random.default_rng(0)
    vectors = {
        n: [0.5] * 8 if n % 3 == 0 else rng.normal(n % 5 * 3, size=8).tolist()
        for n in range(-300, 600)
    }
    df = documents(spark, vectors.items(), SCHEMA)
    result_df = search.nearest_neighbours(
        df, df.filter("vec_id % 4 = 0"), 5, 1 - 1e-9, sample_rows=sample_rows
    )
    assert_same_rows(result_df, brute_force_knn(vectors, range(-300, 600, 4), 5))


def test_ignores_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    valid_vectors = {
        1: [1.0, 0.0],
        2: [0.0, 1.0],
        3: [0.0, -1.0],
        4: [1.0, 2.0, 3.0],
        5: [3.0, 2.0, 1.0],
        6: [7.0],
    }
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
    ]
    rows = [
        *valid_vectors.items(),
        *enumerate(invalid_vectors, 10),
        (2, [0.0, 1.0]),
        (3, [-9.0, 0.0]),
        (None, [1.0, 1.0]),
    ]
    df = documents(spark, rows, SCHEMA)
    assert_same_rows(
        search.nearest_neighbours(df, df),
        brute_force_knn(valid_vectors, valid_vectors, 10),
    )


def test_empty_input_returns_no_rows(spark):
    empty_df = documents(spark, [], SCHEMA)
    one_row_df = documents(spark, [(1, [1.0])], SCHEMA)
    assert (
        search.nearest_neighbours(empty_df, one_row_df).count()
        == search.nearest_neighbours(one_row_df, empty_df).count()
        == 0
    )


@pytest.mark.parametrize("count", [1, 128, 129, 3_000])
def test_kd_tree_yields_all_points_in_distance_order(count):
    rng = np.random.default_rng(count)
    points = rng.normal(size=(count, 3))
    query = rng.normal(size=3)
    indices = np.concatenate(
        [batch[0] for batch in KdTree(points).nearest_first(query)]
    )
    assert (
        indices.tolist() == np.argsort(np.linalg.norm(points - query, axis=1)).tolist()
    )


def test_radius_search_visits_all_matching_regions_and_few_others():
    points = np.random.default_rng(2).normal(size=(4_000, 3))
    regions = Regions(points[:1_000], 64)
    _, region_ids = regions.within(points, np.full(len(points), np.nan))
    rows, visited = regions.within(points[:50], np.full(50, 0.1))
    for row in range(50):
        assert set(
            region_ids[np.square(points - points[row]).sum(axis=1) <= 0.1]
        ) <= set(visited[rows == row])
    assert len(set(region_ids)) == 64 and len(visited) < 50 * 8


def test_search_stops_early_with_high_recall_on_clustered_vectors():
    rng = np.random.default_rng(1)
    vectors = np.repeat(rng.normal(size=(200, 48)), 25, axis=0) + rng.normal(
        0, 0.1, (5_000, 48)
    )
    index = ProjectedIndex(
        np.arange(5_000), vectors, Projection.with_confidence(0.95, 8)
    )
    hits = 0
    for query_id in range(0, 5_000, 100):
        neighbour_ids, _, n_verified = index.search(query_id, vectors[query_id], 10)
        hits += len(
            set(neighbour_ids)
            & set(np.argsort(np.linalg.norm(vectors - vectors[query_id], axis=1))[1:11])
        )
        assert n_verified < 100
    assert hits >= 0.95 * 500


def test_chi_square_quantiles_match_published_tables():
    cases = {(0.95, 1): 3.841, (0.95, 6): 12.592, (0.99, 12): 26.217, (0.1, 15): 8.547}
    assert [chi_square_quantile(*case) for case in cases] == pytest.approx(
        list(cases.values()), abs=1e-3
    )
