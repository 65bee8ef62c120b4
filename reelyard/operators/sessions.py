"""Gap-based sessionization of user ratings. Sessions can be extended incrementally as messages arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, floor, lit, make_dt_interval

from reelyard.functions.times import epoch_seconds
from reelyard.operators.films import drop_null_rows
from reelyard.operators.genre_ratings import rating_total_aggregates, totals

SESSION_COLUMNS = (
    "user_id bigint, first_at timestamp_ntz, last_at timestamp_ntz, "
    "message_count bigint, rating_sum double, rating_count bigint"
)


def build_partial_sessions(messages: DataFrame, gap_minutes: int) -> DataFrame:
    """Aggregate messages into one ``SESSION_COLUMNS`` row per user and time bucket of ``gap_minutes``.

    Messages in the same bucket always share a session. Pre-aggregating them bounds each user's rows
    in the ``merge_sessions`` window by the number of buckets, regardless of message volume.
    """
    time_bucket = floor(epoch_seconds(col("rated_at")) / (gap_minutes * 60)).alias(
        "slot"
    )
    return (
        drop_null_rows(messages, "user_id", "rated_at")
        .groupBy("user_id", time_bucket)
        .agg(
            F.min("rated_at").alias("first_at"),
            F.max("rated_at").alias("last_at"),
            count("*").alias("message_count"),
            *totals(),
        )
        .drop("slot")
    )


def merge_sessions(partial_sessions: DataFrame, gap_minutes: int) -> DataFrame:
    """Merge each user's partial or full sessions that overlap or are at most ``gap_minutes`` apart."""
    user_window = Window.partitionBy("user_id").orderBy("first_at")
    previous_end = F.max("last_at").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    exceeds_gap = col("first_at") > previous_end + make_dt_interval(
        mins=lit(gap_minutes)
    )
    return (
        partial_sessions.withColumn("after_pause", exceeds_gap)
        .withColumn("session", count_if("after_pause").over(user_window))
        .groupBy("user_id", "session")
        .agg(
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
            F.sum("message_count").alias("message_count"),
            *rating_total_aggregates(),
        )
        .drop("session")
    )
