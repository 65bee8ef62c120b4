"""Queries that train models on the datasets in a data directory and save each to a new scratch lake."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelyard.lake import Lake
from reelyard.models.film_models import predict_averages, predict_genre
from reelyard.models.offsets import adjusted_ratings
from reelyard.models.rating_model import train, tune
from reelyard.models.recommendations import mark_later_likes, recommend
from reelyard.models.retraining import ModelRetrainer
from reelyard.models.segments import segment_users
from reelyard.operators.genre_ratings import SCI_FI
from reelyard.plans.replay import split_feed_by_time
from reelyard.sinks.tables import SnapshotTable
from reelyard.sources.datasets import load, load_all


def bias_adjusted_movie_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each film's average rating, adjusted for user bias and damped for small sample sizes."""
    return adjusted_ratings(load(spark, data_dir, "ratings"))


def train_rating_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the rating model and predict each active user's latest rated film, which is held out from training."""
    return train(Lake.scratch(spark), load(spark, data_dir, "ratings"))


def tune_rating_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grid-search nine damping settings, save the best rating model and return each validation error."""
    return tune(Lake.scratch(spark), load(spark, data_dir, "ratings"))


def retrain_on_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain on each of two batches of rating updates and report whether the new model beat the current one."""
    ratings, updates = load_all(spark, data_dir, "ratings", "rating_updates")
    retrainer = ModelRetrainer(Lake.scratch(spark))
    retrainer.seed(ratings)
    for batch in split_feed_by_time(updates):
        retrainer.apply(batch)
    return retrainer.decisions()


def recommend_genre_movies(
    spark: SparkSession, data_dir: str, genre: str = SCI_FI
) -> DataFrame:
    """Recommend ten unseen films to each fan of a genre, evaluate them against later ratings and save the table."""
    movies, ratings, updates = load_all(
        spark, data_dir, "movies", "ratings", "rating_updates"
    )
    recommendations = mark_later_likes(recommend(movies, ratings, genre), updates)
    return SnapshotTable(Lake.scratch(spark), "recommendations").replace(
        recommendations
    )


def predict_movie_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each film's average rating from its genres and release year."""
    return predict_averages(
        Lake.scratch(spark), *load_all(spark, data_dir, "movies", "ratings")
    )


def predict_missing_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each film is Sci-Fi from its titles and tags."""
    predictions = predict_genre(
        Lake.scratch(spark), *load_all(spark, data_dir, "movies", "movie_tags"), SCI_FI
    )
    return predictions.withColumnRenamed("in_genre", "is_scifi")


def cluster_user_tastes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster active users into six segments by the genres they rate."""
    return segment_users(
        Lake.scratch(spark), *load_all(spark, data_dir, "movies", "ratings")
    )
