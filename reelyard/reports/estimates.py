"""Approximate dashboard metrics using sketches, which merge across tasks to avoid shuffling user or movie rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    map_from_arrays,
    percentile_approx,
    year,
)

from reelyard.operators.films import drop_null_rows, film_genres, join_genres
from reelyard.operators.frequent import frequent_values
from reelyard.operators.genre_ratings import film_totals, mean_rating
from reelyard.session import materialize, settings

# 2**14 registers give a standard error of 0.8 percent.
_HLL_LOG_REGISTERS = 14
# By default Spark falls back to sort-based aggregation beyond 128 groups. 4096 sketches take 32 MB per task.
_IN_MEMORY_SKETCH_CONF = {
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "4096"
}
# The relative rank error of a percentile is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 2_000


def estimate_audience_sizes(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Count ratings and estimate distinct raters per genre and year, with an all-time rollup (null ``rating_year``)."""
    valid_ratings = drop_null_rows(ratings, "user_id", "rating", "rated_at").select(
        "user_id", "movie_id", year("rated_at").alias("rating_year")
    )
    yearly_sketches = (
        join_genres(valid_ratings, movies)
        .groupBy("genre", "rating_year")
        .agg(
            count("*").alias("rating_count"),
            hll_sketch_agg("user_id", _HLL_LOG_REGISTERS).alias("users"),
        )
    )
    with settings(ratings.sparkSession, _IN_MEMORY_SKETCH_CONF):
        yearly_sketches = materialize(yearly_sketches)
    return yearly_sketches.groupingSets(
        [["genre", "rating_year"], ["genre"]], "genre", "rating_year"
    ).agg(
        F.sum("rating_count").alias("rating_count"),
        hll_sketch_estimate(hll_union_agg("users")).alias("approx_users"),
    )


def estimate_rating_percentiles(
    movies: DataFrame, ratings: DataFrame, pcts: Sequence[int] = (5, 25, 50, 75, 95)
) -> DataFrame:
    """Estimate percentiles of per-movie average ratings within each genre, for a box plot."""
    averages = film_totals(drop_null_rows(ratings, "rating")).select(
        "movie_id", mean_rating().alias("avrating")
    )
    percentiles = percentile_approx(
        "avrating", [pct / 100 for pct in pcts], _PERCENTILE_ACCURACY
    )
    genre_percentiles = (
        averages.join(film_genres(movies), "movie_id")
        .groupBy("genre")
        .agg(
            count("*").alias("film_count"),
            map_from_arrays(lit(list(pcts)), percentiles).alias("by_pct"),
        )
    )
    exploded = genre_percentiles.select(
        "*", explode("by_pct").alias("pct", "approx_avrating")
    )
    return exploded.select("genre", "pct", "film_count", "approx_avrating")


def estimate_most_rated(ratings: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Find movies that account for more than roughly ``min_share`` of all rating rows, with estimated counts."""
    return frequent_values(ratings, "movie_id", min_share)
