"""Test that block-partitioned propagation matches the reference implementation and shuffles only numeric arrays."""

from __future__ import annotations

import re

import numpy as np
import pytest

from reelyard.models.offsets import Damping, OffsetFitter
from reelyard.operators import blocks
from reelyard.session import TASK_ROWS_SETTING, materialize, settings, create_small_df
from tests.compare import assert_same_rows

PAIRS_SCHEMA = "user_id bigint, movie_id bigint, rating_sum double, rating_count bigint"
UNIFORM_PAIRS = [
    (user, (user + n * n) % 60, 1.0 + (user + n) % 4, 1 + n % 2)
    for user in range(40)
    for n in range(3)
]
SKEWED_PAIRS = UNIFORM_PAIRS + [(40, movie, 1.0 + movie % 5, 1) for movie in range(60)]


def compute_reference_movie_biases(pairs, damping, iterations):
    user_ids, movie_ids, sums, counts = map(np.array, zip(*pairs))
    mean = sums.sum() / counts.sum()
    user_biases = np.zeros(user_ids.max() + 1)
    for _ in range(iterations):
        movie_biases = np.bincount(
            movie_ids, sums - counts * (mean + user_biases[user_ids])
        ) / (np.bincount(movie_ids, counts) + damping.film)
        user_biases = np.bincount(
            user_ids, sums - counts * (mean + movie_biases[movie_ids])
        ) / (np.bincount(user_ids, counts) + damping.user)
    return movie_biases.tolist()


@pytest.mark.parametrize(
    ("pairs", "packed", "sweeps"), [(UNIFORM_PAIRS, True, 13), (SKEWED_PAIRS, False, 3)]
)
def test_biases_match_reference_with_and_without_block_partitioning(
    spark, pairs, packed, sweeps
):
    dampings = [Damping(5, 2), Damping(1, 0)]
    pairs_df = create_small_df(spark, pairs, PAIRS_SCHEMA)
    first_biases, second_biases = (
        compute_reference_movie_biases(pairs, damping, sweeps) for damping in dampings
    )
    with settings(spark, {TASK_ROWS_SETTING: "3"}):
        assert (blocks.block_count(pairs_df) is not None) == packed
        fitted_df = OffsetFitter(pairs_df, dampings).films(sweeps)
    assert_same_rows(
        fitted_df,
        [
            (movie, first_biases[movie], second_biases[movie])
            for movie in {pair[1] for pair in pairs}
        ],
    )


def test_iteration_shuffles_values_twice_without_ids_or_edges(
    spark, monkeypatch, capsys
):
    plans = []
    cached_before = len(spark.sparkContext._jsc.getPersistentRDDs())

    def capture_plan_and_materialize(df):
        df.explain("formatted")
        plans.append(capsys.readouterr().out)
        return materialize(df)

    monkeypatch.setattr(blocks, "materialize", capture_plan_and_materialize)
    OffsetFitter(
        create_small_df(spark, UNIFORM_PAIRS, PAIRS_SCHEMA), [Damping(5, 5)]
    ).films(sweeps=4)
    shuffle_inputs = [
        re.sub(r"#\d+L?", "", cols)
        for cols in re.findall(r"\) Exchange\nInput \[\d+\]: \[(.*)\]", plans[-1])
    ]
    assert shuffle_inputs.count("user_block, film_block, value_0") == 2 * 3
    assert len(re.findall(r"\) InMemoryTableScan\n", plans[-1])) == 2 * 3
    assert "ENSURE_REQUIREMENTS" not in plans[-1]
    assert len(spark.sparkContext._jsc.getPersistentRDDs()) <= cached_before
