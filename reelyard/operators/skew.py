"""Skew-aware joins and aggregations that keep tasks small and balanced despite hot keys.

Spark's adaptive skew handling does not apply when one side of a join is aggregated on the join
key, which is the common case here. It also measures bytes, and duplicate rows compress to almost
nothing. Hot keys are therefore detected from a sample and salted. The sample also sets the partition count.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)
from pyspark.sql.types import DateType, IntegralType, StringType, TimestampNTZType

from reelyard.session import (
    is_broadcastable,
    compute_partition_count,
    get_shuffle_partitions,
    get_rows_per_task,
)

# Minimum target row count for each slice (salt bucket) of a hot key. The config key overrides the default.
MIN_SLICE_SETTING = "spark.reelyard.skew.minSliceRows"
_MIN_SLICE_ROWS = 20_000
_SAMPLE_ROWS_PER_SLICE = 200
_EXACT_TYPES = (IntegralType, StringType, DateType, TimestampNTZType)


def compute_salt_hash(df: DataFrame) -> Column:
    """Return a hash expression for salting rows that share a key.

    The partition ID is included so that even duplicate rows are distributed. The hash does not depend
    on row order, floating-point rounding or randomness, so it is deterministic across task retries.
    """
    hash_cols = [
        field.name for field in df.schema if isinstance(field.dataType, _EXACT_TYPES)
    ]
    return F.hash(spark_partition_id(), *hash_cols)


@dataclass(frozen=True)
class HotKeys:
    """Keys that are too frequent for one task, with the number of salt buckets for each.

    Keys are stored as 64-bit hashes, so the mapping stays small regardless of the key columns.
    """

    columns: Sequence[str]
    slices: Mapping[int, int]
    salt: str
    estimated_rows: float

    @classmethod
    def find(cls, df: DataFrame, *key_cols: str, salt: str = "_salt") -> HotKeys:
        """Detect the few keys whose estimated row count exceeds half an average partition or a full task."""
        spark = df.sparkSession
        max_keys = 2 * get_shuffle_partitions(spark)
        min_rows = int(spark.conf.get(MIN_SLICE_SETTING, str(_MIN_SLICE_ROWS)))
        fraction = min(1.0, _SAMPLE_ROWS_PER_SLICE / min_rows)
        sample_df = (
            df.select(*key_cols)
            .sample(fraction, seed=0)
            .select(xxhash64(*key_cols).alias("key"))
        )
        key_counts = dict(
            sample_df.rollup("key")
            .count()
            .orderBy(desc("count"), "key")
            .limit(max_keys + 1)
            .collect()
        )
        sample_size = key_counts.pop(None, 0)
        bucket_size = max(
            min(sample_size / max_keys, get_rows_per_task(spark) * fraction),
            min_rows * fraction,
        )
        buckets_per_key = {
            key_hash: math.ceil(n / bucket_size)
            for key_hash, n in key_counts.items()
            if n > bucket_size
        }
        return cls(key_cols, buckets_per_key, salt, sample_size / fraction)

    @property
    def join_columns(self) -> list[str]:
        return [*self.columns, self.salt] if self.slices else [*self.columns]

    def spread(self, df: DataFrame) -> DataFrame:
        """Assign each row to one of its key's salt buckets."""
        return (
            df.withColumn(self.salt, pmod(compute_salt_hash(df), self._slice_count()))
            if self.slices
            else df
        )

    def replicate(self, lookup_df: DataFrame) -> DataFrame:
        """Replicate each row across all of its key's salt buckets."""
        if not self.slices:
            return lookup_df
        return lookup_df.withColumn(
            self.salt, explode(sequence(lit(0), self._slice_count() - 1))
        )

    def deal(self, df: DataFrame) -> DataFrame:
        """Repartition salted or replicated rows by key and salt, unless the estimated input fits in one task."""
        spark = df.sparkSession
        if self.estimated_rows <= get_rows_per_task(spark):
            return df
        return df.repartition(
            compute_partition_count(spark, self.estimated_rows), *self.join_columns
        )

    def _slice_count(self) -> Column:
        key_hash = xxhash64(*self.columns)
        buckets_per_key = expr(
            f"map({', '.join(f'{hot_key}L, {count}' for hot_key, count in self.slices.items())})"
        )
        return when(key_hash.isin(*self.slices), buckets_per_key[key_hash]).otherwise(1)


def partition_by_key(
    df: DataFrame, *key_cols: str, sample_from: DataFrame | None = None
) -> DataFrame:
    """Repartition ``df`` to bound task size when grouping by columns that include ``key_cols``.

    When there are nearly as many groups as rows, map-side aggregation only wastes memory. The rows
    are therefore shuffled first, and aggregations and windows over the key need no further shuffle.
    Hot keys are salted, in which case Spark merges their partial results. If ``df`` is expensive to
    compute, pass a cheaper table with the same keys and a similar row count as ``sample_from``.
    """
    source_df = df if sample_from is None else sample_from
    if is_broadcastable(source_df):
        return df
    hot_keys = HotKeys.find(source_df, *key_cols)
    return hot_keys.deal(hot_keys.spread(df)).drop(hot_keys.salt)


def join_skewed(
    fact_df: DataFrame,
    lookup_df: DataFrame,
    join_key: str,
    how: str = "inner",
    sample_from: DataFrame | None = None,
) -> DataFrame:
    """Join a possibly skewed ``fact_df`` to a ``lookup_df`` with few rows per key.

    Small inputs use a plain join, which Spark broadcasts. Otherwise hot keys are salted and the
    partition count scales with the number of fact rows. The result always matches the plain
    join. If ``fact_df`` is expensive to compute, pass a cheaper table with the same hot keys
    as ``sample_from``.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(
            f"a salted join cannot keep unmatched lookup rows, so it cannot be {how!r}"
        )
    if how in ("inner", "left_semi"):
        fact_df = fact_df.filter(col(join_key).isNotNull())
    if is_broadcastable(lookup_df) or is_broadcastable(fact_df):
        return fact_df.join(lookup_df, join_key, how)
    hot_keys = HotKeys.find(fact_df if sample_from is None else sample_from, join_key)
    return (
        hot_keys.deal(hot_keys.spread(fact_df))
        .join(hot_keys.deal(hot_keys.replicate(lookup_df)), hot_keys.join_columns, how)
        .drop(hot_keys.salt)
    )


def join_many_to_many(left: DataFrame, right: DataFrame, *join_keys: str) -> DataFrame:
    """Inner join two DataFrames that may both be skewed, even on the same keys.

    For each key, every salt bucket on one side is joined to every salt bucket on the other.
    """
    if is_broadcastable(left) or is_broadcastable(right):
        return left.join(right, list(join_keys))
    left_hot_keys = HotKeys.find(left, *join_keys, salt="_left_salt")
    right_hot_keys = HotKeys.find(right, *join_keys, salt="_right_salt")
    join_cols = list(
        dict.fromkeys(left_hot_keys.join_columns + right_hot_keys.join_columns)
    )
    joined_df = right_hot_keys.replicate(left_hot_keys.spread(left)).join(
        left_hot_keys.replicate(right_hot_keys.spread(right)), join_cols
    )
    return joined_df.drop(left_hot_keys.salt, right_hot_keys.salt)
