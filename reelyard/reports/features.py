"""Datasets for data science: individual ratings, point-in-time features, and per-movie and per-user features."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    avg,
    col,
    count,
    count_distinct,
    sqrt,
    try_divide,
    when,
)

from reelyard.functions.titles import full_title
from reelyard.operators.feeds import RATING_COLUMNS
from reelyard.operators.films import drop_null_rows, films, join_genres
from reelyard.operators.genre_ratings import movies_by_genre
from reelyard.operators.running import sample_events, add_exclusive_running_sums
from reelyard.operators.skew import join_many_to_many, partition_by_key
from reelyard.session import materialize


def rating_rows(movies: DataFrame, ratings: DataFrame, genre: str) -> DataFrame:
    """Join a genre's ratings to movie titles, returning one row per rating and matching catalog row."""
    titles = movies_by_genre(movies, genre).select(
        "movie_id", full_title(col("title")).alias("full_title")
    )
    joined = join_many_to_many(ratings, titles, "movie_id")
    return joined.select("movie_id", "full_title", "user_id", "rating", "rated_at")


def point_in_time_features(ratings: DataFrame, tags: DataFrame) -> DataFrame:
    """Add the user's and movie's prior rating count and mean, and the movie's tagger count, to each complete rating.

    Only events strictly before a rating contribute to its features, which prevents data leakage in training.
    """
    valid_ratings = drop_null_rows(ratings, *RATING_COLUMNS).select(*RATING_COLUMNS)
    grouped_tags = drop_null_rows(tags, "user_id", "movie_id", "tagged_at").groupBy(
        "movie_id", "user_id"
    )
    first_tags = materialize(grouped_tags.agg(F.min("tagged_at").alias("rated_at")))
    # Plan the per-movie ranges from events without the per-user sums, so those sums are computed only once.
    base_events = valid_ratings.unionByName(first_tags, allowMissingColumns=True)
    sample = sample_events(base_events)
    user_sum_exprs = {"user_count": "1", "user_sum": "rating"}
    with_user_sums = add_exclusive_running_sums(
        valid_ratings,
        "user_id",
        "rated_at",
        user_sum_exprs,
        drop_null_rows(sample, "rating"),
    )
    events = with_user_sums.unionByName(first_tags, allowMissingColumns=True)
    movie_sum_exprs = {
        "film_count": "rating IS NOT NULL",
        "film_sum": "rating",
        "taggers": "rating IS NULL",
    }
    with_movie_sums = add_exclusive_running_sums(
        events, "movie_id", "rated_at", movie_sum_exprs, sample, carry_from=base_events
    )

    def build_features(entity: str) -> list[Column]:
        mean = try_divide(f"{entity}_sum", f"{entity}_count")
        return [
            col(f"{entity}_count").cast("long").alias(f"{entity}_rating_count"),
            mean.alias(f"{entity}_avrating"),
        ]

    return drop_null_rows(with_movie_sums, "rating").select(
        *RATING_COLUMNS,
        *build_features("user"),
        *build_features("film"),
        col("taggers").cast("long").alias("tagger_count"),
    )


def movie_features(movies: DataFrame, ratings: DataFrame, tags: DataFrame) -> DataFrame:
    """Build one row of catalog, rating and tag features per movie, including unrated movies."""
    valid_ratings = drop_null_rows(ratings, "movie_id", "rating")
    rater_counts = valid_ratings.groupBy("movie_id").agg(
        count_distinct("user_id").alias("rater_count")
    )
    tag_counts = tags.groupBy("movie_id").agg(count("tag_text").alias("tag_count"))
    features = films(movies)
    for feature_group in (
        _compute_rating_statistics(valid_ratings),
        rater_counts,
        tag_counts,
    ):
        features = features.join(feature_group, "movie_id", "left")
    return features.fillna(0, ["rating_count", "rater_count", "tag_count"]).select(
        "movie_id",
        array_join("genres", "|").alias("genres"),
        "release_year",
        "rating_count",
        "rater_count",
        "avrating",
        "rating_median",
        "rating_stddev",
        "first_rated_at",
        "last_rated_at",
        "tag_count",
    )


def _compute_rating_statistics(ratings: DataFrame) -> DataFrame:
    """Compute exact statistics from each movie's rating histogram, without collecting its individual ratings."""
    histogram = ratings.groupBy("movie_id", "rating").agg(
        count("*").alias("n"),
        F.min("rated_at").alias("first_at"),
        F.max("rated_at").alias("last_at"),
    )
    movie_window = Window.partitionBy("movie_id")
    n = col("n")
    rating = col("rating")
    total = col("total")
    cumulative_histogram = histogram.withColumns(
        {
            "reached": F.sum(n).over(movie_window.orderBy(rating)),
            "total": F.sum(n).over(movie_window),
            "mean": F.sum(n * rating).over(movie_window) / F.sum(n).over(movie_window),
        }
    )
    lower_median = F.min(when(2 * col("reached") >= total, rating))
    upper_median = F.min(when(2 * col("reached") > total, rating))
    variance = try_divide(F.sum(n * (rating - col("mean")) ** 2), F.sum(n) - 1)
    return cumulative_histogram.groupBy("movie_id").agg(
        F.sum(n).alias("rating_count"),
        F.max("mean").alias("avrating"),
        ((lower_median + upper_median) / 2).alias("rating_median"),
        sqrt(variance).alias("rating_stddev"),
        F.min("first_at").alias("first_rated_at"),
        F.max("last_at").alias("last_rated_at"),
    )


def user_genre_features(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Compute each user's rating count, average and share of ratings per genre, along with their overall average."""
    valid_ratings = drop_null_rows(ratings, "user_id", "rating").select(
        "user_id", "movie_id", "rating"
    )
    # Include each rating once more under a null genre to compute the user's overall metrics.
    genre_ratings = join_genres(valid_ratings, movies).unionByName(
        valid_ratings, allowMissingColumns=True
    )
    genre_stats = (
        partition_by_key(genre_ratings, "user_id", sample_from=valid_ratings)
        .groupBy("user_id", "genre")
        .agg(count("*").alias("rating_count"), avg("rating").alias("avrating"))
    )

    def get_user_measure(measure: str) -> Column:
        return F.max(when(col("genre").isNull(), col(measure))).over(
            Window.partitionBy("user_id")
        )

    share = col("rating_count") / get_user_measure("rating_count")
    return drop_null_rows(
        genre_stats.withColumns(
            {"user_avrating": get_user_measure("avrating"), "share": share}
        ),
        "genre",
    )
