"""Distributed ranking that avoids single-task bottlenecks."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc_nulls_last, expr, rank, spark_partition_id

from reelyard.session import materialize


def global_rank(
    df: DataFrame, order_by: Sequence[Column | str], rank_col: str
) -> DataFrame:
    """Add the global rank as ``rank_col``: one plus the number of rows that sort strictly earlier.

    Rows are range-partitioned and ranked within each partition, then offset by the row count of
    the preceding partitions. Range boundaries are sampled, so the partitioned data is materialized
    to keep both reads of it consistent.
    """
    partitioned_df = materialize(
        df.repartitionByRange(*order_by).withColumn("_range", spark_partition_id())
    )
    row_counts = dict(partitioned_df.groupBy("_range").count().collect())
    offsets = accumulate(
        (row_counts.get(range_id, 0) for range_id in range(max(row_counts, default=0))),
        initial=0,
    )
    rank_offset = expr(
        f"array({', '.join(f'{offset}L' for offset in offsets)})[_range]"
    )
    local_rank = rank().over(Window.partitionBy("_range").orderBy(*order_by))
    return partitioned_df.select(
        (rank_offset + local_rank).alias(rank_col), *df.columns
    )


def top_n_per_group(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[Column | str], count: int
) -> DataFrame:
    """Return the first ``count`` rows of each group, with their row number in ``place``.

    Spark applies the limit in every task before the shuffle, so no task receives a huge group in full.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(col("place") <= count)


def get_latest_per_key(
    df: DataFrame, key_cols: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row per key, ordering by ``order_by`` descending with nulls last."""
    return top_n_per_group(
        df, key_cols, [desc_nulls_last(column) for column in order_by], 1
    ).drop("place")
