"""Genre tables updated incrementally from new rating files, or from the rating and catalog feeds together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, lit, struct

from reelyard.functions.titles import validate_genre_pattern, full_title, in_genre
from reelyard.lake import Lake, NotStoredError
from reelyard.operators.feeds import deduplicate_messages
from reelyard.operators.films import drop_null_rows
from reelyard.operators.genre_ratings import (
    SCI_FI,
    film_totals,
    genre_columns,
    movies_by_genre,
    rating_total_aggregates,
    totals,
)
from reelyard.operators.skew import join_skewed
from reelyard.plans.build import GENRE_TABLE
from reelyard.plans.refresh import IncrementalGenreTable, pin_genre
from reelyard.sinks.exports import validate_output_table_name
from reelyard.sinks.formats import COMMA_TEXT
from reelyard.sinks.keyed_table import KeyedTable
from reelyard.sources import layouts
from reelyard.sources.delimited import read_delimited
from reelyard.streaming.runner import run_stream, watch_folder


def follow_rating_files(
    lake: Lake, genre: str = SCI_FI, table: str = GENRE_TABLE, every: str | None = None
) -> DataFrame:
    """Ingest each new rating file into the genre table and publish its export file after every update.

    The movies folder is assumed to be static. As long as it is, the table always matches a full
    rebuild over the files received so far.
    """
    ratings_folder = lake.require_folder(layouts.RATINGS_FOLDER)
    movies_df = read_delimited(
        lake.spark, lake.require_folder(layouts.MOVIES_FOLDER), layouts.MOVIES
    )
    incremental_table = IncrementalGenreTable(lake, movies_df, genre, table)

    def process_batch(paths: list[str], load_no: int) -> None:
        incremental_table.add(
            read_delimited(lake.spark, paths, layouts.RATINGS), load_no
        )
        incremental_table.publish(COMMA_TEXT)

    watch_folder(lake, table, ratings_folder, process_batch, every)
    if not incremental_table.version:
        return lake.spark.createDataFrame(
            [], "title string, year string, avrating double"
        )
    return incremental_table.read().drop("rating_count")


class LiveGenreTable:
    """A genre table seeded from stored movies and ratings, then updated from the rating and catalog feeds.

    The streaming state holds each movie's new rating totals and latest catalog message. Each
    micro-batch merges that state with the movie's baseline and recomputes only the previous and
    current titles of the changed movies. No rating is read twice, and every table is looked up by
    key, so a batch reads only the affected partitions.
    """

    # A movie's baseline: its catalog rows, flagged as ``listed``, plus one row with its rating totals.
    # Also used for a movie's share of each title's totals, where a row that is not ``listed`` is a tombstone.
    _FILMS = "movie_id bigint, full_title string, rating_sum double, rating_count bigint, listed boolean"
    # Each title's per-movie shares, plus one aggregate row flagged as ``pooled``.
    _TITLES = f"{_FILMS}, pooled boolean, title string, year string, avrating double"

    def __init__(self, lake: Lake, genre: str = SCI_FI, table: str = GENRE_TABLE):
        self.lake = lake
        self.genre = validate_genre_pattern(genre)
        self.table = validate_output_table_name(table)
        pin_genre(lake, table, genre)
        self._first = KeyedTable(
            lake, f"_{table}_first", self._FILMS, ["movie_id"], sliced=True
        )
        self._shares = KeyedTable(
            lake, f"_{table}_shares", self._FILMS, ["movie_id"], sliced=True
        )
        self._titles = KeyedTable(
            lake, f"_{table}_titles", self._TITLES, ["full_title"], sliced=True
        )
        view_sql = f"SELECT title, year, avrating FROM {lake.qualified(self._titles.name)} WHERE pooled AND listed"
        lake.declare_view(
            table,
            view_sql,
            f"The average ratings of {genre} films, following both feeds",
        )

    def read(self) -> DataFrame:
        return self.lake.table(self.table)

    def seed(self, movies_df: DataFrame, ratings_df: DataFrame) -> None:
        """Write the table's initial state, unless it has already been seeded.

        Totals are stored for movies of every genre, because an update can move any movie into this genre.
        """
        if self._titles.version:
            return
        titles_df = movies_by_genre(movies_df, self.genre).select(
            "movie_id", full_title(col("title")).alias("full_title")
        )
        self._first.upsert(
            _union_with_listed_flag(titles_df, film_totals(ratings_df)), version=1
        )
        shares_df = join_skewed(*_split_rows_and_totals(self._first.read()), "movie_id")
        self._shares.upsert(shares_df.withColumn("listed", lit(True)), version=1)
        self._titles.upsert(_add_title_aggregates(self._shares.read()), version=1)

    def follow(
        self, rating_feed: DataFrame, movie_feed: DataFrame, every: str | None = None
    ) -> DataFrame:
        """Apply the messages from both streams, regardless of arrival order, and return the table."""
        if not self._titles.version:
            raise NotStoredError(
                "the genre table must be seeded before it can follow the feeds"
            )
        is_included = in_genre(col("genres"), self.genre) & ~col("removed").eqNullSafe(
            True
        )
        message = struct(
            "sent_at",
            "update_id",
            is_included.alias("belongs"),
            full_title(col("title")).alias("title"),
        )
        ratings_df = deduplicate_messages(
            rating_feed.select("update_id", "movie_id", "rating")
        )
        catalog_df = movie_feed.select("movie_id", message.alias("message"))
        movie_state_df = (
            drop_null_rows(
                ratings_df.unionByName(catalog_df, allowMissingColumns=True), "movie_id"
            )
            .groupBy("movie_id")
            .agg(
                *totals(),
                bool_or(col("message").isNull()).alias("rated"),
                F.max("message").alias("message"),
            )
        )
        run_stream(self.lake, self.table, movie_state_df, self._apply, "update", every)
        return self.read()

    def _apply(self, changes_df: DataFrame, load_no: int) -> None:
        """Apply a micro-batch. Commit titles before shares: a retry needs the old shares to find the old titles."""
        version = load_no + 1
        if version <= self._shares.version:
            return
        with self.lake.staged(self._shares_of(changes_df)) as shares_df:
            titles_df = (
                self._shares.with_stored(shares_df)
                .filter("listed")
                .select("full_title")
                .distinct()
            )
            with self.lake.staged(titles_df) as affected_df:
                previous_df = (
                    self._titles.lookup(affected_df)
                    .filter("NOT pooled")
                    .select(*shares_df.columns)
                )
                merged_df = previous_df.join(
                    changes_df, "movie_id", "left_anti"
                ).unionByName(shares_df.filter("listed"))
                self._titles.upsert(
                    _add_title_aggregates(
                        _union_with_listed_flag(merged_df, affected_df)
                    ),
                    version,
                )
            self._shares.upsert(shares_df, version)

    def _shares_of(self, changes_df: DataFrame) -> DataFrame:
        """Recompute each changed movie's share of its titles' rating totals."""
        ids_df = changes_df.select("movie_id")
        baseline_df, baseline_totals_df = _split_rows_and_totals(
            self._first.lookup(ids_df)
        )
        totals_df = baseline_totals_df.union(
            changes_df.filter("rated").select(*baseline_totals_df.columns)
        )
        unedited_df = join_skewed(
            baseline_df,
            changes_df.filter(col("message").isNull()).select("movie_id"),
            "movie_id",
        )
        titles_df = unedited_df.union(
            changes_df.filter("message.belongs").select("movie_id", "message.title")
        )
        return _union_with_listed_flag(
            join_skewed(
                titles_df,
                totals_df.groupBy("movie_id").agg(*rating_total_aggregates()),
                "movie_id",
            ),
            ids_df,
        )


def _union_with_listed_flag(listed_df: DataFrame, unlisted_df: DataFrame) -> DataFrame:
    flagged_df = listed_df.withColumn("listed", lit(True))
    return flagged_df.unionByName(
        unlisted_df.withColumn("listed", lit(False)), allowMissingColumns=True
    )


def _split_rows_and_totals(baseline_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    titles_df = baseline_df.filter("listed").select("movie_id", "full_title")
    return titles_df, baseline_df.filter("NOT listed").select(
        "movie_id", "rating_sum", "rating_count"
    )


def _add_title_aggregates(shares_df: DataFrame) -> DataFrame:
    """Return the listed shares plus one aggregate row per title, which is ``listed`` if any of its shares is."""
    totals_df = shares_df.groupBy("full_title").agg(
        *rating_total_aggregates(), bool_or("listed").alias("listed")
    )
    agg_df = totals_df.select("*", *genre_columns(), lit(True).alias("pooled"))
    return agg_df.unionByName(
        shares_df.filter("listed").withColumn("pooled", lit(False)),
        allowMissingColumns=True,
    )
