"""Build pipeline: write the average rating per film in a genre to a table for dashboards."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, lit, lower, trim, when

from reelyard.functions.titles import validate_genre_pattern, split_genres
from reelyard.lake import Lake
from reelyard.operators.genre_ratings import (
    SCI_FI,
    genre_columns,
    genre_ratings,
    title_totals,
)
from reelyard.plans.source_tables import BUILD_SOURCES
from reelyard.sinks.exports import validate_output_table_name
from reelyard.sinks.tables import SnapshotTable

log = logging.getLogger(__name__)

GENRE_TABLE = "scifi"
ALL_GENRES_TABLE = "all_genres"
_GENRE_PARTITION_COLUMN = "genre_folder"


def build(
    lake: Lake, genre: str = SCI_FI, table: str = GENRE_TABLE, replace: bool = False
) -> DataFrame:
    """Register the raw directories as tables, then write and return the genre table.

    The build is idempotent: it creates only what is missing, so rerunning also completes an
    interrupted run. With ``replace``, the genre table is recomputed; if that fails, the existing
    table is preserved.
    """
    validate_genre_pattern(genre)
    snapshot_table = SnapshotTable(lake, validate_output_table_name(table))
    BUILD_SOURCES.register(lake)
    if snapshot_table.version and not replace:
        log.info("keeping the stored table %s", lake.qualified(table))
        return snapshot_table.read()
    return snapshot_table.replace(genre_ratings(*BUILD_SOURCES.read(lake), genre))


def build_all_genres(
    lake: Lake, movies: DataFrame, ratings: DataFrame, table: str = ALL_GENRES_TABLE
) -> DataFrame:
    """Write ``(genre, title, year, avrating)`` for every genre label in a single pass over the ratings.

    The table is partitioned by genre for ``read_genre`` and fully overwritten on each run.
    """
    movie_genres = movies.withColumn("genre", explode(split_genres(col("genres"))))
    avg_ratings = title_totals(
        movie_genres, ratings, by=["genre"], selective=False
    ).select(
        "genre",
        *genre_columns(),
        _genre_partition_value(col("genre")).alias(_GENRE_PARTITION_COLUMN),
    )
    snapshot_table = SnapshotTable(
        lake, validate_output_table_name(table), partition_by=[_GENRE_PARTITION_COLUMN]
    )
    # Rebalance so that a small genre is written as one file and a large one is split across tasks.
    return snapshot_table.replace(
        avg_ratings.hint("rebalance", _GENRE_PARTITION_COLUMN)
    ).drop(_GENRE_PARTITION_COLUMN)


def read_genre(lake: Lake, label: str, table: str = ALL_GENRES_TABLE) -> DataFrame:
    """Read one genre from the table written by ``build_all_genres``, using partition pruning."""
    all_genres_df = SnapshotTable(
        lake, table, partition_by=[_GENRE_PARTITION_COLUMN]
    ).read()
    predicate = (col(_GENRE_PARTITION_COLUMN) == _genre_partition_value(lit(label))) & (
        col("genre") == label
    )
    return all_genres_df.filter(predicate).select("title", "year", "avrating")


def _genre_partition_value(label: Column) -> Column:
    """Trim and lowercase a free-text label for partitioning, using ``other`` if it is not a safe directory name."""
    trimmed = trim(label)
    return when(trimmed.rlike(r"^[A-Za-z][A-Za-z-]{0,63}\z"), lower(trimmed)).otherwise(
        "other"
    )
