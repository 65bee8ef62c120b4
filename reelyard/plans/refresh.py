"""Incrementally refresh a genre table and its published file without rereading historical ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame

from reelyard.lake import Lake, NotStoredError
from reelyard.operators.genre_ratings import (
    SCI_FI,
    genre_columns,
    movies_by_genre,
    rating_total_aggregates,
    title_totals,
)
from reelyard.paths import LakePath
from reelyard.plans.build import GENRE_TABLE
from reelyard.plans.export import get_published_path
from reelyard.plans.message_log import MessageLog
from reelyard.sinks.exports import validate_output_table_name, publish_file
from reelyard.sinks.formats import JSON_LINES, FileFormat
from reelyard.sinks.tables import SnapshotTable

# The seed is the table's first version, and batch N maps to version N + 1.
_SEED_VERSION = 1


def pin_genre(lake: Lake, table: str, genre: str) -> None:
    """Record the table's genre on first use. Raise if it was created for another genre or by the build flow."""
    marker_path = lake.table_folder(f"_{table}_genre")
    if not marker_path.exists() and lake.table_folder(table).exists():
        raise ValueError(
            f"the table {lake.qualified(table)} was stored by another job and cannot be added to"
        )
    if (pinned_genre := lake.fixed_at_first_use(marker_path, genre)) != genre:
        raise ValueError(
            f"the table {lake.qualified(table)} holds the genre {pinned_genre!r}, not {genre!r}"
        )


class IncrementalGenreTable:
    """A genre table with a ``rating_count``, backed by per-title rating sums to support incremental updates."""

    def __init__(
        self,
        lake: Lake,
        movies: DataFrame,
        genre: str = SCI_FI,
        table: str = GENRE_TABLE,
    ):
        self.lake = lake
        self.name = validate_output_table_name(table)
        self._films = movies_by_genre(movies, genre)
        self._stored = SnapshotTable(lake, f"_{table}_totals")
        pin_genre(lake, table, genre)
        if self.version:
            self._expose()

    @property
    def version(self) -> int:
        return self._stored.version

    def read(self) -> DataFrame:
        return self._stored.read().select("title", "year", "avrating", "rating_count")

    def add(self, ratings: DataFrame, version: int) -> None:
        """Merge ``ratings`` into the totals and commit as ``version``. No-op if already at or past that version."""
        current_version = self.version
        if version <= current_version:
            return
        totals = title_totals(self._films, ratings)
        if current_version:
            previous_totals = self._stored.read().select(*totals.columns)
            totals = (
                previous_totals.union(totals)
                .groupBy("full_title")
                .agg(*rating_total_aggregates())
            )
        self._stored.replace(totals.select(*genre_columns(), *totals.columns), version)
        if not current_version:
            self._expose()

    def publish(self, file_format: FileFormat) -> LakePath:
        """Publish the table as a file, unless this version was already published and the file still exists."""
        output_path = get_published_path(self.name, file_format)
        marker = self._stored.marker(f"PUBLISHED.{file_format.extension}")
        was_published = marker.exists()
        if not (was_published and self.lake.path(output_path).exists()):
            publish_file(
                self.lake, self.read().drop("rating_count"), output_path, file_format
            )
        if not was_published:
            marker.write_text("")
        return self.lake.path(output_path)

    def _expose(self) -> None:
        query = f"SELECT {', '.join(self.read().columns)} FROM {self.lake.qualified(self._stored.name)}"
        self.lake.declare_view(
            self.name, query, "Average ratings, kept current as ratings arrive"
        )


class GenreRefresh:
    """Merges batches of the rating feed into a genre table, counting each distinct message exactly once.

    A batch's new messages are first committed to the log ``TABLE_messages``. All pending messages
    in the log are then applied to the table, which also completes any interrupted refresh.
    """

    def __init__(
        self,
        lake: Lake,
        movies: DataFrame,
        genre: str = SCI_FI,
        table: str = GENRE_TABLE,
    ):
        self.table = IncrementalGenreTable(lake, movies, genre, table)
        self._messages = MessageLog(
            lake,
            f"{table}_messages",
            "update_id bigint, movie_id bigint, rating double",
        )

    def seed(self, ratings: DataFrame) -> None:
        """Initialize the table from the ratings that precede the feed. No-op if already seeded."""
        self.table.add(ratings, _SEED_VERSION)

    def apply(self, batch: DataFrame, file_format: FileFormat = JSON_LINES) -> LakePath:
        """Apply a batch to the table and republish its file. Neither is rewritten if there are no new messages."""
        if not self.table.version:
            raise NotStoredError(
                "the genre table must be seeded before deliveries are applied"
            )
        batch_no = self._messages.record(batch)
        pending = self._messages.since(self.table.version - _SEED_VERSION)
        if not pending.isEmpty():
            self.table.add(pending, batch_no + _SEED_VERSION)
        return self.table.publish(file_format)
