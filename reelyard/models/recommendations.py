"""Recommend unseen films of a genre to users who like that genre.

A film's score for a user is ``(1 + taste_weight * similarity) / rank``. ``rank`` is the film's
popularity rank within the genre by number of likes. ``similarity``, from 0 to 1, is the cosine
similarity between the film's genres and the genres of all films the user likes.

The preference boost is bounded, so the top films for a user who has rated k films of the genre all
fall within the first ``(1 + taste_weight) * (k + count)`` ranks, and only those are scored. This is
equivalent to scoring every film for every user, at a cost linear in the number of ratings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_except,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    desc,
    desc_nulls_last,
    explode,
    floor,
    greatest,
    least,
    lit,
    map_from_entries,
    sequence,
    size,
    sqrt,
    struct,
    try_divide,
    zeroifnull,
)

from reelyard.operators.films import (
    LIKE_STARS,
    drop_null_rows,
    films,
    genre_film_ids,
    distinct_likes,
    join_genres,
)
from reelyard.operators.ranking import global_rank, top_n_per_group
from reelyard.operators.skew import join_skewed
from reelyard.session import materialize, get_shuffle_partitions

# Ranks are split into ranges ("runs") of this length to spread very active users across tasks.
_RUN_LENGTH = 1_000


def recommend(
    movies: DataFrame,
    ratings: DataFrame,
    genre: str,
    count: int = 10,
    taste_weight: float = 1.0,
) -> DataFrame:
    """Return ``(user_id, place, movie_id, score)``: the top unseen films per user who likes a film of the genre."""
    likes = materialize(distinct_likes(ratings))
    ranked_films = materialize(_rank_films(movies, likes, genre))
    seen_ranks = materialize(_collect_seen_ranks(ratings, ranked_films))
    search_depth = ceil((1 + taste_weight) * (F.sum(size("seen")) + count)).alias(
        "depth"
    )
    target_users = (
        seen_ranks.groupBy("user_id")
        .agg(search_depth, F.max("best").alias("best"))
        .filter(col("best") >= LIKE_STARS)
    )
    unseen_ranks = materialize(
        _find_unseen_ranks(
            target_users.drop("best").join(
                _build_genre_preferences(likes, movies), "user_id", "left"
            ),
            seen_ranks,
        )
    )

    # Nearly all candidates come from the first rank range, which is small enough to broadcast.
    candidate_ranks = unseen_ranks.select(
        "user_id", "run", "taste", "taste_norm", explode("ranks").alias("rank")
    )
    first_run_candidates = candidate_ranks.filter("run = 0").join(
        broadcast(ranked_films.filter(col("rank") < _RUN_LENGTH)), "rank"
    )
    candidates = first_run_candidates.unionByName(
        join_skewed(candidate_ranks.filter("run > 0"), ranked_films, "rank")
    )

    dot_product = aggregate(
        "genres", lit(0.0), lambda acc, label: acc + zeroifnull(col("taste")[label])
    )
    similarity = least(
        zeroifnull(try_divide(dot_product, col("taste_norm") * sqrt(size("genres")))),
        lit(1.0),
    )
    scored = candidates.select(
        "user_id",
        "movie_id",
        ((1 + taste_weight * similarity) / col("rank")).alias("score"),
    )
    recommendations = top_n_per_group(
        scored, ["user_id"], [desc("score"), "movie_id"], count
    )
    return recommendations.select("user_id", "place", "movie_id", "score")


def mark_later_likes(recommendations: DataFrame, later_ratings: DataFrame) -> DataFrame:
    """Add a ``later_liked`` flag indicating whether the user liked the film in ``later_ratings``."""
    later_likes = distinct_likes(later_ratings).withColumn("later_liked", lit(True))
    flagged = recommendations.join(later_likes, ["user_id", "movie_id"], "left").fillna(
        {"later_liked": False}
    )
    return flagged.select(*recommendations.columns, "later_liked")


def _rank_films(movies: DataFrame, likes: DataFrame, genre: str) -> DataFrame:
    """Return ``(rank, movie_id, genres)`` for the films of the genre, ranked by descending like count."""
    genre_films = (
        films(movies)
        .select("movie_id", "genres")
        .join(genre_film_ids(movies, genre), "movie_id", "left_semi")
    )
    like_counts = genre_films.join(
        likes.groupBy("movie_id").count(), "movie_id", "left"
    )
    return global_rank(
        like_counts, [desc_nulls_last("count"), "movie_id"], "rank"
    ).drop("count")


def _collect_seen_ranks(ratings: DataFrame, ranked_films: DataFrame) -> DataFrame:
    """Return ``(user_id, run, seen, best)``: the rated ranks and the highest rating per user and rank range."""
    user_ratings = drop_null_rows(ratings, "user_id").select(
        "user_id", "movie_id", "rating"
    )
    return (
        join_skewed(user_ratings, ranked_films.select("movie_id", "rank"), "movie_id")
        .groupBy("user_id", floor(col("rank") / _RUN_LENGTH).alias("run"))
        .agg(collect_set("rank").alias("seen"), F.max("rating").alias("best"))
    )


def _find_unseen_ranks(target_users: DataFrame, seen_ranks: DataFrame) -> DataFrame:
    """Return one row per user and ``run`` up to the user's ``depth``, with the unrated ``ranks`` in that range."""
    user_runs = target_users.withColumn(
        "run", explode(sequence(lit(0), floor(col("depth") / _RUN_LENGTH)))
    )
    repartitioned = user_runs.repartition(
        get_shuffle_partitions(target_users.sparkSession), "user_id", "run"
    )
    run_start = col("run") * _RUN_LENGTH
    run_ranks = sequence(
        greatest(run_start, lit(1)), least(run_start + _RUN_LENGTH - 1, "depth")
    )
    unseen_ranks = array_except(run_ranks, coalesce("seen", array()))
    return repartitioned.join(seen_ranks, ["user_id", "run"], "left").select(
        *user_runs.columns, unseen_ranks.alias("ranks")
    )


def _build_genre_preferences(likes: DataFrame, movies: DataFrame) -> DataFrame:
    """Return each user's like counts per genre as the map ``taste``, with its L2 norm as ``taste_norm``."""
    genre_counts = join_genres(likes, movies).groupBy("user_id", "genre").count()
    return genre_counts.groupBy("user_id").agg(
        map_from_entries(collect_list(struct("genre", "count"))).alias("taste"),
        sqrt(F.sum(col("count") ** 2)).alias("taste_norm"),
    )
