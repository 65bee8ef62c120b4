"""Baseline rating model: global mean plus a film offset and a user offset (the bias terms).

The offsets are fitted by alternating least squares: each iteration updates the film offsets given
the user offsets, then the reverse. Damping regularises an offset towards zero by adding a
pseudo-count of ratings at the mean (Koren, "Factor in the neighbors", 2010).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from reelyard.operators.films import MID_STARS, drop_null_rows, is_valid_rating
from reelyard.operators.genre_ratings import (
    mean_rating,
    rating_total_aggregates,
    totals,
)
from reelyard.operators.propagation import FILM, USER, RatingGraph
from reelyard.operators.skew import partition_by_key
from reelyard.session import materialize


@dataclass(frozen=True)
class Damping:
    """Regularisation strengths for film and user offsets, as pseudo-counts of ratings at the mean."""

    film: float
    user: float


def filter_valid_ratings(ratings: DataFrame) -> DataFrame:
    """Keep rows that are valid for training: non-null user and film ids and an in-range rating."""
    id_columns = {column: col(column).cast("long") for column in (USER, FILM)}
    return (
        drop_null_rows(ratings, USER, FILM)
        .filter(is_valid_rating())
        .withColumns(id_columns)
    )


def aggregate_pair_totals(ratings: DataFrame) -> DataFrame:
    """Aggregate valid ratings into ``rating_sum`` and ``rating_count`` per user-film pair."""
    valid_ratings = filter_valid_ratings(ratings).select(USER, FILM, "rating")
    return (
        partition_by_key(valid_ratings, USER, FILM).groupBy(USER, FILM).agg(*totals())
    )


class OffsetFitter:
    """Fits offsets to user-film ``pairs`` with ``rating_sum`` and ``rating_count`` columns.

    All damping settings are fitted in the same passes over the data. The offsets for the i-th
    setting are returned in columns ``film_i`` and ``user_i``.
    """

    def __init__(self, pairs: DataFrame, dampings: Sequence[Damping]):
        self._dampings = dampings
        self.film_totals = materialize(
            pairs.groupBy(FILM).agg(*rating_total_aggregates())
        )
        global_mean = (
            self.film_totals.agg(*rating_total_aggregates())
            .select(mean_rating())
            .first()[0]
        )
        self.mean = MID_STARS if global_mean is None else global_mean
        negated_residual = col("rating_count") * self.mean - col("rating_sum")
        self._graph = RatingGraph(pairs)
        self._shortfalls = RatingGraph(
            pairs.select(
                USER,
                FILM,
                col("rating_count").alias("weight"),
                negated_residual.alias("base"),
            )
        )

    def films(self, sweeps: int) -> DataFrame:
        """Return the film offsets after ``sweeps`` iterations, with user offsets initialised to zero.

        Each user propagates their negated offset to the films they rated, which corrects for user bias.
        """
        count = col("rating_count")
        residual_sum = col("rating_sum") - count * self.mean
        terms = {}
        for i, damping in enumerate(self._dampings):
            damped_count = count + damping.film
            terms |= {
                f"value_{i}": residual_sum / damped_count,
                f"base_{i}": residual_sum / damped_count,
                f"factor_{i}": 1 / damped_count,
            }
        user_dampings = [damping.user for damping in self._dampings]
        offsets = self._shortfalls.propagate(
            self.film_totals.withColumns(terms), user_dampings, sweeps - 1
        )
        return offsets.toDF(FILM, *(f"film_{i}" for i in range(len(user_dampings))))

    def users(self, film_offsets: DataFrame) -> DataFrame:
        """Compute the user offsets, holding ``film_offsets`` fixed."""
        count = col("rating_count")
        offsets = []
        for i, damping in enumerate(self._dampings):
            residual_sum = F.sum(
                col("rating_sum") - count * (self.mean + col(f"film_{i}"))
            )
            offsets.append(
                (residual_sum / (F.sum(count) + damping.user)).alias(f"user_{i}")
            )
        return self._graph.to_users(film_offsets).agg(*offsets)


def adjusted_ratings(
    ratings: DataFrame, damping: Damping = Damping(5, 5), sweeps: int = 10
) -> DataFrame:
    """Return each film's raw average rating and an average adjusted for user bias and small sample size."""
    fitter = OffsetFitter(materialize(aggregate_pair_totals(ratings)), [damping])
    film_stats = fitter.film_totals.join(fitter.films(sweeps), FILM)
    adjusted = (fitter.mean + col("film_0")).alias("adjusted_rating")
    return film_stats.select(
        FILM, "rating_count", mean_rating().alias("avrating"), adjusted
    )
