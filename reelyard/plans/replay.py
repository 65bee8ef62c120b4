"""Replay historical data from a data folder into a new lake, for backfills or testing jobs."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from reelyard.lake import Lake
from reelyard.plans.landing import unpack_archive
from reelyard.session import run_in_parallel
from reelyard.sources.datasets import load
from reelyard.sources.layouts import MOVIES_FOLDER, RATINGS_ALT_FOLDER, RATINGS_FOLDER

# Maps each raw folder to the line archive that contains its files.
ARCHIVES = {
    MOVIES_FOLDER: "movie_lines",
    RATINGS_FOLDER: "rating_lines",
    RATINGS_ALT_FOLDER: "rating_alt_lines",
}


def create_lake_from_archives(
    spark: SparkSession, data_dir: str, *folders: str
) -> Lake:
    """Create a scratch lake and populate its raw ``folders`` with all files from their line archives."""
    lake = Lake.scratch(spark)
    deliver_files(lake, data_dir, dict.fromkeys(folders, lit(True)))
    return lake


def deliver_files(
    lake: Lake, data_dir: str, file_filters: Mapping[str, Column]
) -> None:
    """Unpack into each folder the archived files that match its filter."""

    def unpack(folder: str) -> None:
        unpack_archive(
            lake,
            load(lake.spark, data_dir, ARCHIVES[folder]).filter(file_filters[folder]),
            folder,
        )

    run_in_parallel(lake.spark, unpack, list(file_filters))


def get_delivery_filters(cutoff: str = "ratings-2020") -> tuple[Column, Column]:
    """Return filters that split an archive into two batches by file name, the second starting at ``cutoff``."""
    is_second_batch = col("file_name") >= cutoff
    return ~is_second_batch, is_second_batch


def split_feed_by_time(
    feed: DataFrame, cutoff: str = "2025-01-08"
) -> tuple[DataFrame, DataFrame]:
    """Split a feed into two batches by ``sent_at``, the second starting at ``cutoff``."""
    is_second_batch = col("sent_at") >= lit(cutoff).cast("timestamp_ntz")
    return feed.filter(~is_second_batch), feed.filter(is_second_batch)
