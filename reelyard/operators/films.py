"""Film-level views of the catalog, where all rows with the same non-null id represent one film."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    explode,
    explode_outer,
    greatest,
    least,
    lit,
    sort_array,
)

from reelyard.functions.titles import split_genres, release_year
from reelyard.operators.genre_ratings import movies_by_genre
from reelyard.operators.skew import join_skewed

# The rating scale in stars, and the minimum rating that counts as a like.
MIN_STARS = 0.5
MAX_STARS = 5.0
MID_STARS = (MIN_STARS + MAX_STARS) / 2
LIKE_STARS = 4.0


def is_valid_rating() -> Column:
    """Return whether ``rating`` is within the rating scale."""
    return col("rating").between(MIN_STARS, MAX_STARS)


def clip_to_scale(rating: Column) -> Column:
    """Clip ``rating`` to the bounds of the rating scale."""
    return least(greatest(rating, lit(MIN_STARS)), lit(MAX_STARS))


def films(movies: DataFrame) -> DataFrame:
    """Return ``(movie_id, genres, title, release_year)`` per film: sorted distinct genres, minimum title and year."""
    exploded = movies.filter(col("movie_id").isNotNull()).select(
        "movie_id", "title", explode_outer(split_genres(col("genres"))).alias("genre")
    )
    return exploded.groupBy("movie_id").agg(
        sort_array(collect_set("genre")).alias("genres"),
        F.min("title").alias("title"),
        F.min(release_year(col("title"))).alias("release_year"),
    )


def film_genres(movies: DataFrame) -> DataFrame:
    """Return the distinct ``(movie_id, genre)`` pairs."""
    movies_with_id = movies.filter(col("movie_id").isNotNull())
    return movies_with_id.select(
        "movie_id", explode(split_genres(col("genres"))).alias("genre")
    ).distinct()


def join_genres(facts: DataFrame, movies: DataFrame) -> DataFrame:
    """Join ``facts`` to film genres, producing one row per fact and ``genre``. Unmatched rows are dropped."""
    return join_skewed(facts, film_genres(movies), "movie_id")


def genre_film_ids(movies: DataFrame, genre: str) -> DataFrame:
    """Return the distinct ids that have a catalog row matching the pattern ``genre``."""
    return (
        movies_by_genre(movies, genre)
        .select("movie_id")
        .filter(col("movie_id").isNotNull())
        .distinct()
    )


def drop_null_rows(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of ``columns``. Unlike ``dropna``, this filter is pushed down to the scan."""
    return df.filter(" AND ".join(f"{column} IS NOT NULL" for column in columns))


def distinct_likes(ratings: DataFrame) -> DataFrame:
    """Return the distinct ``(user_id, movie_id)`` pairs with a rating of at least ``LIKE_STARS``."""
    likes = drop_null_rows(ratings, "user_id", "movie_id").filter(
        col("rating") >= LIKE_STARS
    )
    return likes.select("user_id", "movie_id").distinct()
