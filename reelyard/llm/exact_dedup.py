"""Exact deduplication that avoids shuffling the largest duplicate groups, using only built-in Spark functions.

A Misra-Gries sketch finds candidate heavy-hitter digests. An exact count verifies them and selects a canonical id for
each. The heavy hitters are broadcast, so their rows are resolved map-side; only the rest are shuffled by digest.

The sketch is Spark's ``approx_top_k``, a mergeable form of Misra-Gries: it keeps a fixed number of counters and
decrements all of them when a new item arrives and no counter is free.
"""

from __future__ import annotations

import math
import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc_nulls_last,
    expr,
    inline,
    lit,
    sha2,
    spark_partition_id,
    struct,
    translate,
    xxhash64,
)

from reelyard.operators.ranking import top_n_per_group
from reelyard.session import materialize

HEAVY_HITTER_SHARE = 0.0005

# With k counters, the sketch is guaranteed to report any item that accounts for more than 5.25 / k of the rows.
_COUNTERS_PER_HEAVY_HITTER = 6
_MERGE_GROUPS = 256


def text_digest(text: Column | str = "text") -> Column:
    """Return the hex SHA-256 digest of the text after ASCII lower-casing. Null is treated as an empty string."""
    return sha2(
        translate(
            coalesce(text, lit("")), string.ascii_uppercase, string.ascii_lowercase
        ),
        256,
    )


def mark_exact_duplicates(
    docs: DataFrame, heavy_hitter_share: float = HEAVY_HITTER_SHARE
) -> DataFrame:
    """Return ``(doc_id, keep_id, group_size, kept, text_sha256)`` for each row.

    Rows are grouped by ``text_digest`` and the largest id in each group is kept; null and empty texts share a group.
    Null ids rank lowest. Identical rows each count towards the group size and get the same result. Empty input
    returns an empty result. ``heavy_hitter_share`` affects only the query plan, not the result.
    """
    digests = _compute_digests(docs)
    heavy_hitters = broadcast(find_heavy_hitters(digests, heavy_hitter_share))
    digest_window = Window.partitionBy("text_sha256")
    long_tail = digests.join(heavy_hitters, "text_sha256", "left_anti").withColumns(
        {
            "keep_id": F.max("doc_id").over(digest_window),
            "group_size": count("*").over(digest_window),
        }
    )
    marked = digests.join(heavy_hitters, "text_sha256").unionByName(long_tail)
    return marked.select(
        "doc_id", "keep_id", "group_size", _is_canonical().alias("kept"), "text_sha256"
    )


def drop_exact_duplicates(
    docs: DataFrame, heavy_hitter_share: float = HEAVY_HITTER_SHARE
) -> DataFrame:
    """Keep exactly one row of ``docs`` per ``mark_exact_duplicates`` group, even if the canonical row is repeated."""
    heavy_hitters = broadcast(
        find_heavy_hitters(_compute_digests(docs), heavy_hitter_share)
    )
    packed = docs.select(
        "doc_id", text_digest().alias("text_sha256"), struct("*").alias("row")
    )
    candidates = packed.join(heavy_hitters, "text_sha256", "left").filter(
        col("group_size").isNull() | _is_canonical()
    )
    order_by = [desc_nulls_last("doc_id"), desc_nulls_last("row.text")]
    return top_n_per_group(candidates, ["text_sha256"], order_by, 1).select("row.*")


def find_heavy_hitters(
    digests: DataFrame, heavy_hitter_share: float = HEAVY_HITTER_SHARE
) -> DataFrame:
    """Return ``(text_sha256, keep_id, group_size)`` for duplicate groups with at least ``heavy_hitter_share`` of rows.

    Regardless of input size, there are at most ``1 / heavy_hitter_share`` such groups and six times as many candidates.
    """
    if not 1e-5 <= heavy_hitter_share <= 1:
        raise ValueError("heavy_share must lie between 0.00001 and 1")
    n_counters = math.ceil(_COUNTERS_PER_HEAVY_HITTER / heavy_hitter_share)
    keyed = digests.withColumn("item", xxhash64("text_sha256"))
    # Merge sketches in two stages so that no single task receives one from every partition.
    sketches = keyed.groupBy(
        (spark_partition_id() % _MERGE_GROUPS).alias("merge_group")
    ).agg(expr(f"approx_top_k_accumulate(item, {n_counters})").alias("summary"))
    # Group by a constant so that empty input yields no rows; a global aggregate fails with no sketches to merge.
    merged = sketches.groupBy(lit("all")).agg(
        expr(f"approx_top_k_combine(summary, {n_counters})").alias("summary")
    )
    candidates = merged.select(
        inline(expr(f"approx_top_k_estimate(summary, {n_counters})"))
    ).select("item")
    exact_counts = (
        keyed.join(broadcast(candidates), "item", "left_semi")
        .groupBy("text_sha256")
        .agg(F.max("doc_id").alias("keep_id"), count("*").alias("group_size"))
    )
    return materialize(
        exact_counts.filter(
            col("group_size") >= max(2, heavy_hitter_share * digests.count())
        )
    )


def _compute_digests(docs: DataFrame) -> DataFrame:
    return materialize(docs.select("doc_id", text_digest().alias("text_sha256")))


def _is_canonical() -> Column:
    return col("doc_id").eqNullSafe(col("keep_id"))
