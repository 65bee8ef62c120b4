"""Tests for model accuracy on held-out data, data leakage, and model persistence."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from reelyard.models import film_models, queries
from reelyard.models.offsets import Damping, filter_valid_ratings
from reelyard.models.rating_model import ModelRegistry, RatingModel, train, tune
from reelyard.models.recommendations import recommend
from reelyard.models.retraining import ModelRetrainer
from reelyard.models.segments import SEGMENT_TABLE, segment_users
from reelyard.session import create_small_df
from reelyard.sources.datasets import MOVIE_SCHEMA, RATING_SCHEMA, load, load_all
from reelyard.sql_fragments import FILM_GENRES
from tests.compare import assert_matches_sql, assert_same_rows, connect_duckdb
from tests.failures import run_with_rename_failure

EXAMPLES_SQL = """(
    SELECT *, count(*) OVER (PARTITION BY user_id) >= 5
              AND row_number() OVER (PARTITION BY user_id ORDER BY latest DESC NULLS LAST, movie_id DESC) = 1 AS held
    FROM (SELECT user_id, movie_id, avg(rating) AS actual, max(rated_at) AS latest FROM ratings
          WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND rating BETWEEN 0.5 AND 5 GROUP BY 1, 2))"""

SPLIT_SQL = "CASE WHEN answer IS NULL THEN 'unlabelled' WHEN movie_id % 5 = 0 THEN 'test' ELSE 'train' END AS subset"


def fetch_rows(data_dir, sql):
    return connect_duckdb(data_dir).execute(sql).fetchall()


def rmse(errors):
    return math.sqrt(np.mean(np.square(list(errors))))


def test_rating_model_beats_movie_mean_baseline_and_is_saved_with_rmse(
    spark, lake, data_dir
):
    rows = train(lake, load(spark, data_dir, "ratings")).collect()
    [(baseline_rmse,)] = fetch_rows(
        data_dir,
        f"""SELECT sqrt(avg((actual - coalesce(film_mean, overall)) ** 2)) FROM (
                SELECT *, avg(actual) FILTER (WHERE NOT held) OVER (PARTITION BY movie_id) AS film_mean,
                       avg(actual) FILTER (WHERE NOT held) OVER () AS overall FROM {EXAMPLES_SQL}) WHERE held""",
    )
    model_rmse = rmse(row.actual - row.predicted for row in rows)
    assert len(rows) >= 200 and model_rmse <= 0.95 * baseline_rmse

    model = ModelRegistry(lake).in_use()
    assert model.held_out_rmse == pytest.approx(model_rmse)
    cold_start_df = create_small_df(
        spark, [(-1, -1), (None, None)], "user_id long, movie_id long"
    )
    assert [row.predicted for row in model.predict(cold_start_df).collect()] == [
        model.mean
    ] * 2


def test_held_out_ratings_do_not_influence_predictions(
    spark, lake, odd_dir, large_scale_plans
):
    ratings = load(spark, odd_dir, "ratings")
    result = train(lake, ratings)
    sql = f"SELECT user_id, movie_id, actual FROM {EXAMPLES_SQL} WHERE held"
    assert_matches_sql(result.drop("predicted"), sql, odd_dir)
    assert all(0.5 <= row.predicted <= 5 for row in result.collect())

    joined_df = ratings.join(result, ["user_id", "movie_id"], "left")
    altered_df = joined_df.withColumn(
        "rating",
        expr("IF(actual IS NOT NULL AND rating BETWEEN 0.5 AND 5, 0.5, rating)"),
    )
    assert_same_rows(
        train(lake, altered_df.select(*ratings.columns)).drop("actual"),
        result.drop("actual"),
    )


def test_tuning_promotes_best_trial_and_matches_standalone_fit(spark, lake, data_dir):
    ratings = load(spark, data_dir, "ratings")
    trials = tune(
        lake, ratings, [Damping(200, 200), Damping(3, 2), Damping(0, 50)]
    ).collect()
    assert [trial.is_best for trial in trials] == [False, True, False]
    best_model = ModelRegistry(lake).in_use()
    assert (best_model.damping, best_model.held_out_rmse) == (
        Damping(3, 2),
        min(trial.validation_rmse for trial in trials),
    )
    train(lake, ratings, Damping(0, 50))
    assert ModelRegistry(lake).in_use().held_out_rmse == pytest.approx(
        trials[2].validation_rmse
    )


def test_retraining_promotes_challenger_only_when_better(spark, lake, data_dir):
    ratings, updates = load_all(spark, data_dir, "ratings", "rating_updates")
    retrainer = ModelRetrainer(lake)
    empty_offsets = create_small_df(spark, [], "movie_id long, film_offset double")
    retrainer.shelf.promote(
        RatingModel(
            1.0,
            Damping(3, 3),
            empty_offsets,
            empty_offsets.toDF("user_id", "user_offset"),
        )
    )
    retrainer.seed(ratings)

    for failing_rename in (2, 3):
        assert run_with_rename_failure(lambda: retrainer.apply(updates), failing_rename)
    assert retrainer.shelf.version == 1
    retrainer.apply(updates)
    retrainer.apply(updates)
    first_decision, replay_decision = retrainer.decisions().collect()
    assert (
        first_decision.promoted
        and first_decision.challenger_rmse < first_decision.incumbent_rmse
    )
    assert first_decision.new_messages == updates.select("update_id").distinct().count()
    assert (
        replay_decision.new_messages,
        replay_decision.promoted,
        retrainer.shelf.version,
    ) == (0, False, 2)
    expected_count = (
        filter_valid_ratings(ratings).count()
        + filter_valid_ratings(updates.distinct()).count()
    )
    assert (
        lake.table("rating_model_examples").agg(F.sum("rating_count")).first()[0]
        == expected_count
    )


def test_retraining_keeps_incumbent_when_challenger_is_worse(spark, lake, data_dir):
    ratings, updates = load_all(spark, data_dir, "ratings", "rating_updates")
    train(lake, ratings)
    retrainer = ModelRetrainer(lake)
    retrainer.seed(ratings.withColumn("rating", lit(0.5)))
    retrainer.apply(updates)
    [decision] = retrainer.decisions().collect()
    assert decision.challenger_rmse > decision.incumbent_rmse
    assert (decision.promoted, retrainer.shelf.version) == (False, 1)


def load_likes_and_history(data_dir):
    scifi_ids = {
        movie
        for (movie,) in fetch_rows(
            data_dir, "SELECT movie_id FROM movies WHERE contains(genres, 'Sci-Fi')"
        )
    } - {None}
    liked, seen = defaultdict(set), defaultdict(set)
    for user, movie, rating, _ in fetch_rows(
        data_dir, "FROM ratings WHERE user_id IS NOT NULL AND movie_id IS NOT NULL"
    ):
        seen[user].add(movie)
        if rating is not None and rating >= 4:
            liked[user].add(movie)
    like_counts = Counter(movie for movies in liked.values() for movie in movies)
    by_popularity = sorted(scifi_ids, key=lambda movie: (-like_counts[movie], movie))
    return (
        {user: movies for user, movies in liked.items() if movies & scifi_ids},
        seen,
        by_popularity,
    )


@pytest.mark.parametrize("run_length", [7, 1000])
def test_recommendations_match_brute_force_scoring(
    spark, odd_dir, large_scale_plans, monkeypatch, run_length
):
    monkeypatch.setattr("reelyard.models.recommendations._RUN_LENGTH", run_length)
    liked, seen, by_popularity = load_likes_and_history(odd_dir)
    genres = defaultdict(
        list,
        fetch_rows(
            odd_dir, f"SELECT movie_id, list(genre) FROM {FILM_GENRES} GROUP BY 1"
        ),
    )
    expected = []
    for user, movies in liked.items():
        profile = Counter(genre for movie in movies for genre in genres[movie])
        norm = math.hypot(*profile.values()) or 1
        scores = [
            (
                -(
                    1
                    + sum(profile[genre] for genre in genres[movie])
                    / norm
                    / math.sqrt(len(genres[movie]))
                )
                / rank,
                movie,
            )
            for rank, movie in enumerate(by_popularity, start=1)
            if movie not in seen[user]
        ]
        expected += [
            (user, position, movie, -score)
            for position, (score, movie) in enumerate(sorted(scores)[:4], start=1)
        ]
    assert_same_rows(
        recommend(*load_all(spark, odd_dir, "movies", "ratings"), "Sci-Fi", count=4),
        expected,
    )


def test_recommendation_hit_rate_is_comparable_to_popularity_baseline(spark, data_dir):
    liked, seen, by_popularity = load_likes_and_history(data_dir)
    future_likes = set(
        fetch_rows(
            data_dir, "SELECT user_id, movie_id FROM rating_updates WHERE rating >= 4"
        )
    )
    baseline = {
        (user, movie)
        for user in liked
        for movie in [movie for movie in by_popularity if movie not in seen[user]][:10]
    }
    rows = queries.recommend_genre_movies(spark, data_dir).collect()
    assert sorted(row[:2] for row in rows) == [
        (user, rank) for user in sorted(liked) for rank in range(1, 11)
    ]
    assert all(
        row.later_liked == ((row.user_id, row.movie_id) in future_likes) for row in rows
    )
    assert (
        sum(row.later_liked for row in rows) >= 0.9 * len(baseline & future_likes) > 0
    )


def test_average_model(spark, lake, data_dir):
    movies, ratings = load_all(spark, data_dir, "movies", "ratings")
    result = film_models.predict_averages(lake, movies, ratings)
    pdf = result.toPandas()
    test_pdf = pdf[pdf.subset == "test"]
    train_mean = pdf[pdf.subset == "train"].actual.mean()
    assert rmse(test_pdf.actual - test_pdf.predicted) <= 0.97 * rmse(
        test_pdf.actual - train_mean
    )

    saved_model = film_models.load_model(lake, film_models.AVERAGE_MODEL)
    rescored_df = film_models.apply_average_model(
        saved_model, film_models.build_catalog_features(movies)
    )
    assert_same_rows(
        rescored_df.select("movie_id", "predicted"),
        result.select("movie_id", "predicted"),
    )


def test_average_model_does_not_leak_test_ratings_on_edge_cases(spark, lake, odd_dir):
    movies, ratings = load_all(spark, odd_dir, "movies", "ratings")
    result = film_models.predict_averages(lake, movies, ratings)
    sql = f"""
        SELECT movie_id, {SPLIT_SQL}, answer AS actual
        FROM (SELECT DISTINCT movie_id FROM movies WHERE movie_id IS NOT NULL)
        LEFT JOIN (SELECT movie_id, avg(rating) AS answer FROM ratings WHERE rating BETWEEN 0.5 AND 5
                   GROUP BY 1 HAVING count(*) >= 5) USING (movie_id)"""
    assert_matches_sql(result.drop("predicted"), sql, odd_dir)
    assert all(0.5 <= row.predicted <= 5 for row in result.collect())
    masked_result = film_models.predict_averages(
        lake, movies, ratings.where("movie_id % 5 != 0")
    )
    assert_same_rows(
        masked_result.select("movie_id", "predicted"),
        result.select("movie_id", "predicted"),
    )


def with_more_frequent_labels(spark, movie_rows, num_labels, films):
    """Return a DataFrame of ``movie_rows`` plus ``films`` filler movies, each with ``num_labels`` genre labels."""
    all_labels = "|".join(f"label {i}" for i in range(num_labels))
    return create_small_df(
        spark,
        [*movie_rows, *((-1 - i, "Unrated", all_labels) for i in range(films))],
        MOVIE_SCHEMA,
    )


def test_average_model_learns_rare_labels_among_many_frequent_labels(spark, lake):
    movies = with_more_frequent_labels(
        spark, [(n, "A (2000)", f"kind {n % 2}") for n in range(100)], 1_100, films=80
    )
    rating_rows = [
        (user, n, 2.0 + n % 2 * 2 if n >= 0 else 3.0, None)
        for n in range(-80, 100)
        for user in range(5)
    ]
    predictions = film_models.predict_averages(
        lake, movies, create_small_df(spark, rating_rows, RATING_SCHEMA)
    ).collect()
    assert max(abs(row.predicted - row.actual) for row in predictions) < 0.1


def test_genre_model(spark, lake, data_dir):
    movies, tags = load_all(spark, data_dir, "movies", "movie_tags")
    result = film_models.predict_genre(lake, movies, tags, "Sci-Fi")
    test_rows = result.where("subset = 'test'").collect()
    positives, negatives = (
        np.array([row.probability for row in test_rows if row.in_genre == label])
        for label in (True, False)
    )
    assert (np.sign(positives[:, None] - negatives).mean() + 1) / 2 >= 0.65

    saved_model = film_models.load_model(lake, film_models.GENRE_MODEL)
    rescored_df = film_models.apply_genre_model(
        saved_model, film_models.build_word_features(movies, tags)
    )
    assert_same_rows(
        rescored_df.select("movie_id", "probability"),
        result.select("movie_id", "probability"),
    )


def test_genre_model_does_not_leak_test_genres_on_edge_cases(spark, lake, odd_dir):
    movies, tags = load_all(spark, odd_dir, "movies", "movie_tags")
    result = film_models.predict_genre(lake, movies, tags, "Sci-Fi")
    sql = f"""
        SELECT movie_id, {SPLIT_SQL}, answer AS in_genre
        FROM (SELECT movie_id, bool_or(contains(nullif(genres, ''), 'Sci-Fi')) AS answer
              FROM movies WHERE movie_id IS NOT NULL GROUP BY 1)"""
    assert_matches_sql(result.drop("probability"), sql, odd_dir)
    assert all(0 <= row.probability <= 1 for row in result.collect())
    relabelled_df = movies.withColumn(
        "genres", expr("IF(movie_id % 5 = 0, 'War', genres)")
    )
    masked_result = film_models.predict_genre(lake, relabelled_df, tags, "Sci-Fi")
    assert_same_rows(
        masked_result.select("movie_id", "probability"),
        result.select("movie_id", "probability"),
    )


def test_genre_model_handles_genre_with_no_positive_examples(spark, lake, odd_dir):
    result = film_models.predict_genre(
        lake, *load_all(spark, odd_dir, "movies", "movie_tags"), "Puppetry"
    )
    assert all(0 <= row.probability < 0.1 for row in result.collect())


def load_user_profiles(data_dir):
    """Return the sorted genres, and each active user's movie count and genre share vector."""
    rated_sql = f"""(SELECT DISTINCT user_id, movie_id, genre FROM ratings JOIN {FILM_GENRES} USING (movie_id)
                 WHERE user_id IS NOT NULL AND rating IS NOT NULL)"""
    users = fetch_rows(
        data_dir,
        f"SELECT user_id, count(DISTINCT movie_id) AS n, list(genre) FROM {rated_sql} GROUP BY 1",
    )
    genres = sorted({genre for _, _, labels in users for genre in labels})
    return genres, {
        user: (n, [labels.count(genre) / n for genre in genres])
        for user, n, labels in users
        if n >= 5
    }


def test_segments_are_compact_and_match_saved_profiles(spark, lake, data_dir):
    rows = segment_users(
        lake, *load_all(spark, data_dir, "movies", "ratings")
    ).collect()
    genres, profiles = load_user_profiles(data_dir)
    points = np.array([profiles[row.user_id][1] for row in rows])
    segments = np.array([row.segment for row in rows])
    assert set(segments) == set(range(6))
    centroids = np.array(
        [points[segments == segment].mean(axis=0) for segment in range(6)]
    )
    assert ((points - centroids[segments]) ** 2).sum() <= 0.65 * (
        (points - points.mean(axis=0)) ** 2
    ).sum()
    assert (
        ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1) == segments
    ).mean() >= 0.9
    expected = [
        (segment, int((segments == segment).sum()), genre, float(share))
        for segment in range(6)
        for genre, share in zip(genres, centroids[segment])
        if share
    ]
    assert_same_rows(lake.table(SEGMENT_TABLE), expected)


def test_segments_separate_profiles_among_many_frequent_labels(spark, lake):
    movies = with_more_frequent_labels(
        spark, [(n, "A", f"kind {n % 6}") for n in range(30)], 600, films=10
    )
    ratings = create_small_df(
        spark,
        [(user, n, 3.0, None) for user in range(300) for n in range(user % 6, 30, 6)],
        RATING_SCHEMA,
    )
    assignments = {
        (row.user_id % 6, row.segment)
        for row in segment_users(lake, movies, ratings).collect()
    }
    assert sorted(segment for _, segment in assignments) == list(range(6))


@pytest.mark.parametrize("users", [1, 9])
def test_users_with_identical_profiles_share_one_segment(spark, lake, users):
    movies = with_more_frequent_labels(spark, [], 600, films=5)
    ratings = create_small_df(
        spark,
        [(user, n, 3.0, None) for user in range(users) for n in range(-5, 0)],
        RATING_SCHEMA,
    )
    assert_same_rows(
        segment_users(lake, movies, ratings), [(user, 5, 0) for user in range(users)]
    )


def test_every_active_user_is_assigned_a_segment_on_edge_cases(
    spark, odd_dir, large_scale_plans
):
    result = queries.cluster_user_tastes(spark, odd_dir)
    assert_same_rows(
        result.drop("segment"),
        [(user, n) for user, (n, _) in load_user_profiles(odd_dir)[1].items()],
    )
    assert {row.segment for row in result.collect()} <= set(range(6))


@pytest.mark.parametrize(
    "query",
    [
        queries.train_rating_model,
        queries.recommend_genre_movies,
        queries.cluster_user_tastes,
        queries.predict_movie_average,
        queries.predict_missing_genre,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, query):
    assert query(spark, empty_dir).count() == 0
