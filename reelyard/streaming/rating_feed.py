"""Jobs whose only streaming source is the rating feed. Each takes the stream and returns the table it maintains."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, make_dt_interval, struct, when

from reelyard.lake import Lake
from reelyard.operators.feeds import RATING_COLUMNS, deduplicate_messages
from reelyard.operators.films import drop_null_rows, film_genres
from reelyard.operators.genre_ratings import (
    mean_rating,
    rating_total_aggregates,
    totals,
)
from reelyard.operators.sessions import (
    SESSION_COLUMNS,
    merge_sessions,
    build_partial_sessions,
)
from reelyard.sinks.exports import validate_output_table_name
from reelyard.sinks.keyed_table import KeyedTable
from reelyard.sinks.tables import LOAD_NO, AppendTable
from reelyard.sources.datasets import RATING_SCHEMA, SCHEMAS
from reelyard.streaming.runner import run_stream


def land_updates(
    lake: Lake,
    feed_df: DataFrame,
    table: str = "landed_updates",
    late_after_hours: int = 24,
    every: str | None = None,
) -> DataFrame:
    """Ingest each message exactly once and return all ingested messages with their ``status``.

    Complete messages go to ``table`` as ``on_time``, or as ``late`` if sent more than ``late_after_hours``
    after ``rated_at``. Messages missing a required field are ``incomplete`` and go to ``<table>_quarantine``.
    """
    schema = f"{SCHEMAS['rating_updates']}, status string"
    landing_table = AppendTable(
        lake,
        f"_{validate_output_table_name(table)}_all",
        schema,
        partition_by=["status"],
    )
    base_query = f"SELECT * FROM {lake.qualified(landing_table.name)}"
    lake.declare_view(
        table, f"{base_query} WHERE status != 'incomplete'", "Complete rating messages"
    )
    lake.declare_view(
        f"{table}_quarantine",
        f"{base_query} WHERE status = 'incomplete'",
        "Incomplete rating messages",
    )

    is_incomplete = expr(" OR ".join(f"{column} IS NULL" for column in RATING_COLUMNS))
    is_late = col("sent_at") > col("rated_at") + make_dt_interval(
        hours=lit(late_after_hours)
    )
    status = (
        when(is_incomplete, "incomplete").when(is_late, "late").otherwise("on_time")
    )
    run_stream(
        lake,
        table,
        deduplicate_messages(feed_df).withColumn("status", status),
        landing_table.append,
        every=every,
    )
    return landing_table.read().drop(LOAD_NO)


def latest_ratings(
    lake: Lake,
    feed_df: DataFrame,
    table: str = "latest_ratings",
    every: str | None = None,
) -> DataFrame:
    """Maintain the latest rating and the message count for each user and movie.

    The latest record per key is held in the state store, so a micro-batch upserts only the keys
    it changed and never reads the target table.
    """
    key_columns = ["user_id", "movie_id"]
    schema = f"{RATING_SCHEMA}, update_id bigint, message_count bigint"
    target_table = KeyedTable(
        lake, validate_output_table_name(table), schema, key_columns, bucketed=True
    )
    latest_df = (
        deduplicate_messages(drop_null_rows(feed_df, *key_columns))
        .groupBy(*key_columns)
        .agg(
            F.max(struct("rated_at", "update_id", "rating")).alias("winner"),
            count("*").alias("message_count"),
        )
        .select(*key_columns, "winner.*", "message_count")
    )
    run_stream(lake, table, latest_df, target_table.upsert, "update", every)
    return target_table.read()


def daily_genre_activity(
    lake: Lake,
    feed_df: DataFrame,
    movies_df: DataFrame,
    table: str = "daily_genre_activity",
    every: str | None = None,
) -> DataFrame:
    """Maintain the rating count and average per genre and day. Late ratings count toward their event date."""
    key_columns = ["genre", "rated_on"]
    schema = "genre string, rated_on date, rating_count bigint, avrating double, rating_sum double"
    target_table = KeyedTable(
        lake, validate_output_table_name(table), schema, key_columns
    )

    def upsert_batch(batch_df: DataFrame, load_no: int) -> None:
        movie_totals_df = batch_df.groupBy(
            "movie_id", col("rated_at").cast("date").alias("rated_on")
        ).agg(*totals())
        delta_df = (
            movie_totals_df.join(film_genres(movies_df), "movie_id")
            .groupBy(*key_columns)
            .agg(*rating_total_aggregates())
        )
        daily_totals_df = (
            target_table.with_stored(delta_df)
            .groupBy(*key_columns)
            .agg(*rating_total_aggregates())
        )
        target_table.upsert(
            daily_totals_df.withColumn("avrating", mean_rating()), load_no
        )

    required_columns = ("movie_id", "rating", "rated_at")
    run_stream(
        lake,
        table,
        deduplicate_messages(
            drop_null_rows(feed_df, *required_columns).select(
                "update_id", *required_columns
            )
        ),
        upsert_batch,
        every=every,
    )
    return target_table.read().drop("rating_sum")


def rating_sessions(
    lake: Lake,
    feed_df: DataFrame,
    table: str = "rating_sessions",
    gap_minutes: int = 30,
    every: str | None = None,
) -> DataFrame:
    """Maintain per-user sessions: consecutive ratings at most ``gap_minutes`` apart.

    Each micro-batch rewrites the sessions of the users it contains, so a late message that closes
    the gap between two sessions merges them.
    """
    schema = f"{SESSION_COLUMNS}, avrating double"
    target_table = KeyedTable(
        lake,
        validate_output_table_name(table),
        schema,
        ["user_id"],
        bucketed=True,
        sliced=True,
    )

    def upsert_batch(batch_df: DataFrame, load_no: int) -> None:
        sessions_df = merge_sessions(
            target_table.with_stored(build_partial_sessions(batch_df, gap_minutes)),
            gap_minutes,
        )
        target_table.upsert(sessions_df.withColumn("avrating", mean_rating()), load_no)

    messages_df = drop_null_rows(feed_df, "user_id", "rated_at").select(
        "update_id", "user_id", "rating", "rated_at"
    )
    run_stream(
        lake, table, deduplicate_messages(messages_df), upsert_batch, every=every
    )
    return target_table.read().drop("rating_sum", "rating_count")
