"""Test that approximate aggregations stay within their documented error bounds."""

from __future__ import annotations

import math

import pytest

from reelyard.reports import queries
from reelyard.sql_fragments import FILM_GENRES
from tests.compare import connect_duckdb


@pytest.fixture(params=["data_dir", "odd_dir", "empty_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_audience_sizes(spark, folder):
    exact = connect_duckdb(folder).execute(f"""
        SELECT genre, year(rated_at) AS rating_year, count(*), count(DISTINCT user_id)
        FROM ratings JOIN {FILM_GENRES} USING (movie_id)
        WHERE user_id IS NOT NULL AND rating IS NOT NULL AND rated_at IS NOT NULL
        GROUP BY GROUPING SETS ((genre, rating_year), (genre))""")
    expected = {
        (genre, year): (row_count, user_count)
        for genre, year, row_count, user_count in exact.fetchall()
    }
    actual = queries.approx_genre_audience(spark, folder).collect()
    assert len(actual) == len(expected)
    for row in actual:
        row_count, user_count = expected[row.genre, row.rating_year]
        assert row.rating_count == row_count
        assert abs(row.approx_users - user_count) <= max(2, 0.05 * user_count)


def test_rating_percentiles(spark, folder):
    exact = connect_duckdb(folder).execute(f"""
        SELECT genre, list(mean)
        FROM (SELECT movie_id, avg(rating) AS mean FROM ratings WHERE rating IS NOT NULL GROUP BY 1)
        JOIN {FILM_GENRES} USING (movie_id) GROUP BY genre""")
    means_by_genre = dict(exact.fetchall())
    actual = queries.approx_genre_rating_quantiles(spark, folder).collect()
    assert sorted(row[:2] for row in actual) == sorted(
        (genre, pct) for genre in means_by_genre for pct in (5, 25, 50, 75, 95)
    )
    for genre, pct, film_count, value in actual:
        means = means_by_genre[genre]
        assert film_count == len(means) and value in means
        assert sum(mean < value for mean in means) <= math.ceil(
            (pct + 1) * film_count / 100
        )
        assert sum(mean <= value for mean in means) >= math.floor(
            (pct - 1) * film_count / 100
        )


def test_most_rated_movies(spark, folder):
    counts_sql = (
        "SELECT movie_id, count(*) FROM ratings WHERE movie_id IS NOT NULL GROUP BY 1"
    )
    exact_counts = dict(connect_duckdb(folder).execute(counts_sql).fetchall())
    total = sum(exact_counts.values())
    actual = queries.approx_most_rated_movies(spark, folder).collect()
    assert {
        movie_id for movie_id, count in exact_counts.items() if count >= 0.002 * total
    } <= {row.movie_id for row in actual}
    for movie_id, estimate, total_count in actual:
        assert total_count == total
        assert (
            exact_counts[movie_id] >= 0.001 * total
            and abs(exact_counts[movie_id] - estimate) <= 0.001 * total
        )
