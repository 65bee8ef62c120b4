"""Incremental interval join of tags and ratings for the same user and movie."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, floor, lit, make_dt_interval, sequence

from reelyard.functions.times import epoch_seconds
from reelyard.lake import Lake
from reelyard.operators.films import drop_null_rows
from reelyard.operators.skew import join_many_to_many
from reelyard.sinks.exports import validate_output_table_name
from reelyard.sinks.tables import LOAD_NO, AppendTable
from reelyard.streaming.runner import run_stateless_stream

_EVENT_SCHEMA = """user_id bigint, movie_id bigint, at timestamp_ntz, week int, tag_text string, rating double, kind string,
    quarter int"""
_PAIR_SCHEMA = "user_id bigint, movie_id bigint, tag_text string, tagged_at timestamp_ntz, rating double, rated_at timestamp_ntz"
_WEEK_SECONDS = 7 * 86400
_QUARTER_WEEKS = 13


def pair_tags_with_ratings(
    lake: Lake,
    tags_df: DataFrame,
    ratings_df: DataFrame,
    table: str = "tagged_ratings",
    within_minutes: int = 60,
    every: str | None = None,
) -> DataFrame:
    """Append each tag-rating pair at most ``within_minutes`` apart as soon as both events have arrived.

    Either event may arrive years late, so a stream-stream join would have to keep both streams in
    state indefinitely. Events are stored in a Parquet table instead, partitioned by quarter and
    sorted by week, so each micro-batch scans only the partitions and weeks its rows can match.
    """
    events_table = AppendTable(
        lake,
        f"_{validate_output_table_name(table)}_events",
        _EVENT_SCHEMA,
        partition_by=["quarter"],
    )
    pairs_table = AppendTable(lake, table, _PAIR_SCHEMA)
    within_seconds = within_minutes * 60

    def process_batch(batch_df: DataFrame, load_no: int) -> None:
        events_table.append(
            batch_df.hint("rebalance", "quarter").sortWithinPartitions(
                "quarter", "kind", "week"
            ),
            load_no,
        )
        new_df = events_table.read().filter(col(LOAD_NO) == load_no)
        if load_no == 1:
            matched_df = _join_within_interval(new_df, new_df, within_seconds)
        else:
            history_df = (
                events_table.read()
                .filter(col(LOAD_NO) < load_no)
                .filter(_nearby_weeks_filter(new_df, within_seconds))
            )
            matched_df = _join_within_interval(
                new_df, new_df.union(history_df), within_seconds
            ).union(_join_within_interval(history_df, new_df, within_seconds))
        pairs_table.append(matched_df, load_no)

    tag_events_df = _to_events(tags_df, "tag", "tagged_at")
    rating_events_df = _to_events(ratings_df, "rating", "rated_at")
    run_stateless_stream(
        lake,
        table,
        tag_events_df.unionByName(rating_events_df, allowMissingColumns=True),
        process_batch,
        every,
    )
    return pairs_table.read().drop(LOAD_NO)


def _to_events(df: DataFrame, event_type: str, time_column: str) -> DataFrame:
    events_df = drop_null_rows(
        df, "user_id", "movie_id", time_column
    ).withColumnRenamed(time_column, "at")
    week, quarter = (
        _time_bucket(weeks * _WEEK_SECONDS).cast("int") for weeks in (1, _QUARTER_WEEKS)
    )
    return events_df.withColumns(
        {"week": week, "quarter": quarter, "kind": lit(event_type)}
    )


def _join_within_interval(
    tag_source_df: DataFrame, rating_source_df: DataFrame, within_seconds: int
) -> DataFrame:
    """Join tags and ratings for the same user and movie that are at most ``within_seconds`` apart.

    The join key includes a time bucket, so when a user repeatedly rates and tags the same movie,
    those events are compared only within each bucket.
    """
    bucket_seconds = 2 * within_seconds + 1
    max_interval = make_dt_interval(secs=lit(within_seconds))
    join_keys = ["user_id", "movie_id", "slot"]
    tags_df = tag_source_df.filter("kind = 'tag'").withColumn(
        "slot", _explode_nearby_time_buckets(bucket_seconds, within_seconds)
    )
    ratings_df = rating_source_df.filter("kind = 'rating'").withColumn(
        "slot", _time_bucket(bucket_seconds)
    )
    joined_df = join_many_to_many(
        tags_df.select(*join_keys, "tag_text", col("at").alias("tagged_at")),
        ratings_df.select(*join_keys, "rating", col("at").alias("rated_at")),
        *join_keys,
    )
    return joined_df.filter(
        F.abs(col("rated_at") - col("tagged_at")) <= max_interval
    ).drop("slot")


def _time_bucket(bucket_seconds: int, offset_seconds: int = 0) -> Column:
    return floor((epoch_seconds(col("at")) + offset_seconds) / bucket_seconds)


def _explode_nearby_time_buckets(bucket_seconds: int, within_seconds: int) -> Column:
    return explode(
        sequence(
            _time_bucket(bucket_seconds, -within_seconds),
            _time_bucket(bucket_seconds, within_seconds),
        )
    )


def _nearby_weeks_filter(events_df: DataFrame, within_seconds: int) -> Column:
    """Build a predicate that prunes partitions and Parquet pages to the weeks near the given events.

    The collected list is bounded by the number of calendar weeks, regardless of data volume.
    """
    weeks = (
        events_df.select(
            _explode_nearby_time_buckets(_WEEK_SECONDS, within_seconds).alias("week")
        )
        .distinct()
        .collect()
    )
    quarters = {row.week // _QUARTER_WEEKS for row in weeks}
    return col("quarter").isin(quarters) & col("week").isin([row.week for row in weeks])
