"""Trace the aggregates in a genre table back to their source files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, zeroifnull

from reelyard.functions.titles import full_title
from reelyard.lake import Lake
from reelyard.operators.genre_ratings import movies_by_genre
from reelyard.operators.prefilter import bloom_semi_join
from reelyard.operators.skew import join_many_to_many
from reelyard.plans.landing import original_file_name
from reelyard.plans.source_tables import MOVIES_TABLE, RATINGS_TABLE
from reelyard.session import materialize
from reelyard.sources.text_tables import get_lineage_view_name


def get_genre_lineage(lake: Lake, genre: str) -> DataFrame:
    """Return ``(full_title, movie_path, rating_path, rating_count, rating_sum)`` from the registered source tables.

    A title's total ``rating_sum`` divided by its total ``rating_count`` is its average in the genre table.
    Ratings are pre-aggregated by movie and file, and both sides of the join are materialized so that
    the source text is parsed only once.
    """
    movies, ratings = (
        lake.table(get_lineage_view_name(name)).filter("movie_id IS NOT NULL")
        for name in (MOVIES_TABLE, RATINGS_TABLE)
    )
    title = full_title(col("title")).alias("full_title")
    path = original_file_name("_source_file")
    genre_movies = materialize(
        movies_by_genre(movies, genre).select(
            "movie_id", title, path.alias("movie_path")
        )
    )
    rating_totals = (
        bloom_semi_join(ratings, genre_movies, "movie_id")
        .groupBy("movie_id", "_source_file")
        .agg(
            count("rating").alias("rating_count"),
            zeroifnull(F.sum("rating")).alias("rating_sum"),
        )
    )
    return (
        join_many_to_many(genre_movies, materialize(rating_totals), "movie_id")
        .groupBy("full_title", "movie_path", path.alias("rating_path"))
        .agg(
            *(F.sum(metric).alias(metric) for metric in ("rating_count", "rating_sum"))
        )
    )
