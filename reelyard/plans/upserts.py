"""Upsert batches from the movie and rating feeds into stored tables.

Both merges rank existing and incoming rows by the same rule, so they are idempotent and
independent of batch order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from reelyard.lake import Lake
from reelyard.operators.feeds import latest_catalog_messages
from reelyard.operators.films import drop_null_rows
from reelyard.operators.ranking import get_latest_per_key
from reelyard.sinks.exports import validate_output_table_name
from reelyard.sinks.keyed_table import KeyedTable
from reelyard.sources.datasets import RATING_SCHEMA, SCHEMAS


class MovieCatalog:
    """The movie catalog table, with columns ``(movie_id, title, genres, update_id)``.

    A deleted movie is hidden from the catalog but kept as a tombstone in the state table, so
    that an older, late-arriving message cannot reinsert it.
    """

    def __init__(self, lake: Lake, table: str = "movie_catalog"):
        self.lake = lake
        self.table = validate_output_table_name(table)
        self._state = KeyedTable(
            lake, f"_{table}_state", SCHEMAS["movie_updates"], key=["movie_id"]
        )
        query = f"SELECT movie_id, title, genres, update_id FROM {lake.qualified(self._state.name)} WHERE NOT removed"
        lake.declare_view(table, query, "The film catalog with its feed merged in")

    def read(self) -> DataFrame:
        return self.lake.table(self.table)

    def seed(self, movies: DataFrame) -> None:
        """Load the initial catalog snapshot, including duplicates, unless the table already exists."""
        self._state.upsert(movies.withColumn("removed", lit(False)), version=1)

    def apply(self, batch: DataFrame) -> None:
        """Apply each movie's latest message, which either replaces all its rows with one row or deletes them."""
        candidates = self._state.with_stored(drop_null_rows(batch, "movie_id"))
        self._state.upsert(
            latest_catalog_messages(drop_null_rows(candidates, "update_id"))
        )


class CurrentRatings:
    """The current rating per user and movie, with the ``update_id`` of its source message.

    The row with the latest ``rated_at`` is kept, with ties broken by highest ``update_id``, then
    highest rating. A late-arriving message that is older than the stored rating is therefore ignored.
    """

    KEY = ("user_id", "movie_id")

    def __init__(self, lake: Lake, table: str = "current_ratings"):
        schema = f"{RATING_SCHEMA}, update_id bigint"
        self._stored = KeyedTable(
            lake, validate_output_table_name(table), schema, self.KEY, bucketed=True
        )

    def read(self) -> DataFrame:
        return self._stored.read()

    def seed(self, ratings: DataFrame) -> None:
        """Load the latest rating per key from the initial snapshot, unless the table already exists."""
        initial_ratings = drop_null_rows(ratings, *self.KEY).withColumn(
            "update_id", lit(None).cast("bigint")
        )
        self._stored.upsert(self._winners(initial_ratings), version=1)

    def apply(self, batch: DataFrame) -> None:
        """Insert new user-movie pairs and update existing ones that have a newer record in the batch."""
        messages = drop_null_rows(batch, *self.KEY).drop("sent_at")
        # Including superseded rows is safe: they were already outranked under the same ordering.
        self._stored.upsert(
            self._winners(self._stored.with_stored(messages, superseded=True))
        )

    def _winners(self, df: DataFrame) -> DataFrame:
        return get_latest_per_key(df, self.KEY, ["rated_at", "update_id", "rating"])
