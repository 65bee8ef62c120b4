"""Streaming queries that process all available data in a data folder, each in its own scratch lake."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from reelyard.lake import Lake
from reelyard.operators.feeds import RATING_COLUMNS
from reelyard.plans.replay import deliver_files, get_delivery_filters
from reelyard.sources.datasets import load, load_all, load_stream
from reelyard.sources.layouts import MOVIES_FOLDER, RATINGS_FOLDER
from reelyard.streaming.genre_tables import LiveGenreTable, follow_rating_files
from reelyard.streaming.rating_feed import (
    daily_genre_activity,
    land_updates,
    latest_ratings,
    rating_sessions,
)
from reelyard.streaming.tagged_ratings import pair_tags_with_ratings


def stream_rating_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the Sci-Fi table after incrementally ingesting the rating files in two deliveries."""
    lake, (earlier_filter, later_filter) = Lake.scratch(spark), get_delivery_filters()
    deliver_files(
        lake, data_dir, {MOVIES_FOLDER: lit(True), RATINGS_FOLDER: earlier_filter}
    )
    follow_rating_files(lake)
    deliver_files(lake, data_dir, {RATINGS_FOLDER: later_filter})
    return follow_rating_files(lake)


def stream_genre_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the Sci-Fi table after applying the rating and movie update streams."""
    table = LiveGenreTable(Lake.scratch(spark))
    table.seed(*load_all(spark, data_dir, "movies", "ratings"))
    return table.follow(
        load_stream(spark, data_dir, "rating_updates"),
        load_stream(spark, data_dir, "movie_updates"),
    )


def stream_land_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated rating messages, each marked as on time, late or incomplete."""
    landed_df = land_updates(
        Lake.scratch(spark), load_stream(spark, data_dir, "rating_updates")
    )
    return landed_df.select("update_id", "status", "sent_at", *RATING_COLUMNS)


def stream_daily_genre_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed's rating count and average rating per genre and day."""
    feed_df = load_stream(spark, data_dir, "rating_updates")
    movies_df = load(spark, data_dir, "movies")
    return daily_genre_activity(Lake.scratch(spark), feed_df, movies_df)


def stream_latest_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest rating in the feed for each user and movie."""
    return latest_ratings(
        Lake.scratch(spark), load_stream(spark, data_dir, "rating_updates")
    )


def stream_rating_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the rating feed's messages into per-user sessions."""
    return rating_sessions(
        Lake.scratch(spark), load_stream(spark, data_dir, "rating_updates")
    )


def stream_tagged_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each tag to the ratings for the same user and movie within one hour of it."""
    tags_df = load_stream(spark, data_dir, "movie_tags")
    ratings_df = load_stream(spark, data_dir, "ratings")
    return pair_tags_with_ratings(Lake.scratch(spark), tags_df, ratings_df)
