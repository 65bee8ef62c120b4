"""Audience segmentation using k-means clustering on the genres that users rate."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count_if,
    explode,
    expr,
    from_json,
    lit,
    map_from_entries,
    posexplode,
    sort_array,
    struct,
    transform_values,
)
from pyspark.sql.types import StructType

from reelyard.lake import Lake
from reelyard.operators.films import drop_null_rows, films
from reelyard.operators.ranking import global_rank
from reelyard.operators.skew import join_skewed, partition_by_key
from reelyard.session import run_in_parallel, materialize
from reelyard.sinks.tables import SnapshotTable

SEGMENT_TABLE = "taste_segments"


def build_taste_profiles(
    movies: DataFrame, ratings: DataFrame, min_films: int = 5
) -> DataFrame:
    """Return ``(user_id, film_count, profile)``, mapping each genre to its share of the user's rated films."""
    rated_pairs = drop_null_rows(ratings, "user_id", "movie_id", "rating").select(
        "user_id", "movie_id"
    )
    distinct_pairs = partition_by_key(rated_pairs, "user_id", "movie_id").distinct()
    pairs_with_genres = join_skewed(
        distinct_pairs,
        films(movies).select("movie_id", "genres"),
        "movie_id",
        sample_from=ratings,
    )
    # ``led`` counts each film only under its first genre, so it sums to the user's film count.
    genre_counts = (
        partition_by_key(pairs_with_genres, "user_id", sample_from=rated_pairs)
        .select("user_id", posexplode("genres").alias("position", "genre"))
        .groupBy("user_id", "genre")
        .agg(F.count("*").alias("films"), count_if(col("position") == 0).alias("led"))
    )
    user_totals = genre_counts.groupBy("user_id").agg(
        F.sum("led").alias("film_count"),
        map_from_entries(collect_list(struct("genre", "films"))).alias("films"),
    )
    profile = transform_values("films", lambda _, count: count / col("film_count"))
    return user_totals.filter(col("film_count") >= min_films).select(
        "user_id", "film_count", profile.alias("profile")
    )


def segment_users(
    lake: Lake,
    movies: DataFrame,
    ratings: DataFrame,
    num_segments: int = 6,
    num_inits: int = 3,
) -> DataFrame:
    """Cluster active users and return ``(user_id, film_count, segment)``.

    k-means can converge to a poor local optimum, so it runs with ``num_inits`` seeds and the lowest-cost
    model is used. Each segment's size and mean profile are written to the ``taste_segments`` table.
    """
    user_features = materialize(
        _with_vectors(materialize(build_taste_profiles(movies, ratings)))
    )
    if len(user_features.select(F.hash("features")).distinct().take(2)) < 2:
        assignments = user_features.withColumn("segment", lit(0))
    else:
        estimators = [
            KMeans(k=num_segments, seed=seed, tol=5e-3, predictionCol="segment")
            for seed in range(num_inits)
        ]
        models = run_in_parallel(
            lake.spark, lambda estimator: estimator.fit(user_features), estimators
        )
        assignments = min(
            models, key=lambda model: model.summary.trainingCost
        ).transform(user_features)
    SnapshotTable(lake, SEGMENT_TABLE).replace(_describe_segments(assignments))
    return assignments.select("user_id", "film_count", "segment")


def _with_vectors(profiles: DataFrame) -> DataFrame:
    """Add ``features``, the profile encoded as a sparse vector with one dimension per observed genre."""
    share_per_genre = explode("profile").alias("genre", "share")
    shares = profiles.select("user_id", share_per_genre)
    genre_index = global_rank(shares.select("genre").distinct(), ["genre"], "dimension")
    partitioned_profiles = partition_by_key(profiles, "user_id", sample_from=shares)
    indexed_shares = join_skewed(
        partitioned_profiles.select("user_id", share_per_genre),
        genre_index,
        "genre",
        sample_from=shares,
    )
    entries = sort_array(
        collect_list(struct((col("dimension") - 1).alias("index"), "share"))
    )
    user_entries = indexed_shares.groupBy("user_id").agg(entries.alias("entries"))
    # No built-in function creates a sparse vector, but from_json can parse its serialized form.
    fields = f"'type', 0, 'size', {genre_index.count()}, 'indices', entries.index, 'values', entries.share"
    vector_json = expr(f"to_json(named_struct('features', named_struct({fields})))")
    vector = from_json(vector_json, StructType().add("features", VectorUDT()))[
        "features"
    ]
    return partitioned_profiles.join(
        user_entries.select("user_id", vector.alias("features")), "user_id"
    )


def _describe_segments(assignments: DataFrame) -> DataFrame:
    """Return ``(segment, user_count, genre, mean_share)`` for each genre that occurs in a segment."""
    segment_sizes = assignments.groupBy("segment").agg(F.count("*").alias("user_count"))
    shares = assignments.select("segment", explode("profile").alias("genre", "share"))
    share_totals = shares.groupBy("segment", "genre").agg(F.sum("share").alias("share"))
    mean_share = (col("share") / col("user_count")).alias("mean_share")
    return segment_sizes.join(share_totals, "segment").select(
        "segment", "user_count", "genre", mean_share
    )
