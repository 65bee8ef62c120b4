"""Find the frequent values (heavy hitters) in a column."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count


def frequent_values(df: DataFrame, column: str, min_share: float) -> DataFrame:
    """Return ``(column, approx_count, total_count)`` for values in at least ``min_share`` of the non-null rows.

    The counts are exact. Spark partially aggregates them before the shuffle, which is cheaper
    than adding every value to a sketch.
    """
    counts = (
        df.filter(col(column).isNotNull())
        .groupBy(column)
        .agg(count("*").alias("approx_count"))
    )
    total_count = counts.agg(F.sum("approx_count")).scalar()
    return counts.withColumn("total_count", total_count).filter(
        col("approx_count") >= min_share * col("total_count")
    )
