"""The genre ratings query and its intermediate steps, run directly on the datasets in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from reelyard.functions.titles import full_title, strip_title_year, extract_title_year
from reelyard.operators.genre_ratings import (
    SCI_FI,
    genre_ratings,
    movies_by_genre,
    genre_sort_order,
)
from reelyard.operators.ranking import global_rank
from reelyard.sources import layouts
from reelyard.sources.datasets import load, load_all
from reelyard.sources.delimited import read_archive


def list_genre_movies(
    spark: SparkSession, data_dir: str, genre: str = SCI_FI
) -> DataFrame:
    """Return the movies matching ``genre``, which may be any regular expression."""
    return movies_by_genre(load(spark, data_dir, "movies"), genre)


def split_title_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each movie title into name and year, using the same rules as the genre tables."""
    title_col = full_title(col("title"))
    return load(spark, data_dir, "movies").select(
        "movie_id",
        title_col.alias("full_title"),
        strip_title_year(title_col).alias("title"),
        extract_title_year(title_col).alias("year"),
    )


def genre_ratings_sorted(
    spark: SparkSession, data_dir: str, genre: str = SCI_FI
) -> DataFrame:
    """Return the average rating per film in a genre, sorted and ranked newest first."""
    avg_ratings = genre_ratings(*load_all(spark, data_dir, "movies", "ratings"), genre)
    return global_rank(avg_ratings, genre_sort_order(), "sort_rank").orderBy(
        "sort_rank"
    )


def genre_ratings_quoted(
    spark: SparkSession, data_dir: str, genre: str = SCI_FI
) -> DataFrame:
    """Compute sorted genre ratings from raw lines, using quote-aware parsing to keep titles containing commas."""
    movies = read_archive(load(spark, data_dir, "movie_lines"), layouts.MOVIES_QUOTED)
    ratings = read_archive(
        load(spark, data_dir, "rating_lines"), layouts.RATINGS_QUOTED
    )
    return genre_ratings(movies, ratings, genre).orderBy(genre_sort_order())
