"""The core query: the average rating of every film in a genre.

Ratings of other genres are filtered out on read, and the rest are pre-aggregated to a sum and a
count per film before the join with the catalog. As a result raw ratings are never shuffled, heavily
rated films cause no skew, and totals can be updated incrementally.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    desc_nulls_last,
    try_divide,
    zeroifnull,
)

from reelyard.functions.titles import (
    full_title,
    in_genre,
    strip_title_year,
    extract_title_year,
)
from reelyard.operators.prefilter import bloom_semi_join
from reelyard.operators.skew import join_skewed

SCI_FI = "Sci-Fi"
COMEDY = "Comedy"


def totals() -> list[Column]:
    """Return the ``rating_sum`` and ``rating_count`` aggregates over the non-null values of ``rating``."""
    return [
        F.sum(col("rating").cast("double")).alias("rating_sum"),
        count("rating").alias("rating_count"),
    ]


def rating_total_aggregates() -> list[Column]:
    """Return the aggregates that merge partial ``rating_sum`` and ``rating_count`` totals."""
    return [
        F.sum("rating_sum").alias("rating_sum"),
        zeroifnull(F.sum("rating_count")).alias("rating_count"),
    ]


def mean_rating() -> Column:
    """Return ``rating_sum / rating_count``, or null if there are no ratings."""
    return try_divide("rating_sum", "rating_count")


def genre_sort_order() -> list[Column]:
    """Return the sort order for genre tables: year descending, then title, both as strings with nulls last."""
    return [desc_nulls_last("year"), asc_nulls_last("title")]


def movies_by_genre(movies: DataFrame, genre: str) -> DataFrame:
    """Return the catalog rows whose ``genres`` string contains a match for the regular expression ``genre``."""
    return movies.filter(in_genre(col("genres"), genre))


def film_totals(ratings: DataFrame) -> DataFrame:
    """Return ``(movie_id, rating_sum, rating_count)`` per non-null id, including ids with only null ratings."""
    return (
        ratings.filter(col("movie_id").isNotNull()).groupBy("movie_id").agg(*totals())
    )


def title_totals(
    movies: DataFrame,
    ratings: DataFrame,
    by: Sequence[str] = (),
    selective: bool = True,
) -> DataFrame:
    """Return ``(*by, full_title, rating_sum, rating_count)`` over the inner join of films and ratings.

    Ids that share a title are aggregated together, and each duplicate catalog row counts its ratings again.
    Disable ``selective`` when ``movies`` covers nearly all films, as the Bloom prefilter is not worth its cost.
    """
    film_titles = movies.select(
        *by, "movie_id", full_title(col("title")).alias("full_title")
    )
    rating_totals = film_totals(
        bloom_semi_join(ratings, film_titles, "movie_id") if selective else ratings
    )
    return (
        join_skewed(film_titles, rating_totals, "movie_id")
        .groupBy(*by, "full_title")
        .agg(*rating_total_aggregates())
    )


def genre_columns(keep_year: bool = False) -> list[Column]:
    """Return the ``title``, ``year`` and ``avrating`` columns derived from title totals."""
    full_title_col = col("full_title")
    return [
        (full_title_col if keep_year else strip_title_year(full_title_col)).alias(
            "title"
        ),
        extract_title_year(full_title_col).alias("year"),
        mean_rating().alias("avrating"),
    ]


def genre_ratings(
    movies: DataFrame, ratings: DataFrame, genre: str, keep_year: bool = False
) -> DataFrame:
    """Return ``(title, year, avrating)`` for every rated title in a genre, in no particular order.

    Titles are grouped before the year is stripped, so remakes remain separate. With ``keep_year``
    the title keeps its ``(YYYY)`` suffix. Sort by ``genre_sort_order()`` if the order matters.
    """
    return title_totals(movies_by_genre(movies, genre), ratings).select(
        *genre_columns(keep_year)
    )
