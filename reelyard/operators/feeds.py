"""Deduplicate and apply rating and movie feed messages, which can arrive out of order or more than once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from reelyard.operators.films import drop_null_rows
from reelyard.operators.ranking import get_latest_per_key
from reelyard.operators.skew import join_skewed
from reelyard.session import register_module_by_value

register_module_by_value(__name__)

RATING_COLUMNS = ("user_id", "movie_id", "rating", "rated_at")
MOVIE_COLUMNS = ("movie_id", "title", "genres")


def deduplicate_messages(feed: DataFrame) -> DataFrame:
    """Deduplicate messages by ``update_id``.

    On a stream Spark drops duplicates only after the shuffle, so a heavily duplicated message
    would overload one task. Each Arrow batch is deduplicated before the shuffle to limit that skew.
    """
    if feed.isStreaming:
        feed = feed.mapInArrow(_deduplicate_batches, feed.schema)
    return feed.dropDuplicates(["update_id"])


def _deduplicate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        _, first_idx = np.unique(batch["update_id"].to_numpy(), return_index=True)
        yield batch.take(first_idx)


def latest_catalog_messages(movie_updates: DataFrame) -> DataFrame:
    """Return each film's latest message by ``sent_at``, then highest ``update_id``. ``removed`` is never null."""
    latest_updates = get_latest_per_key(
        drop_null_rows(movie_updates, "movie_id"),
        ["movie_id"],
        ["sent_at", "update_id"],
    )
    return latest_updates.fillna({"removed": False})


def apply_movie_updates(movies: DataFrame, movie_updates: DataFrame) -> DataFrame:
    """Apply each film's latest message to ``movies``: an upsert replaces all its rows with one, a delete drops them."""
    latest_updates = latest_catalog_messages(movie_updates)
    updated_ids = movie_updates.select("movie_id").distinct()
    unchanged_movies = join_skewed(
        movies.select(*MOVIE_COLUMNS), updated_ids, "movie_id", "left_anti"
    )
    return unchanged_movies.unionByName(
        latest_updates.filter(~col("removed")).select(*MOVIE_COLUMNS)
    )
