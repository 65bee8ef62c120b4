"""Exact nearest neighbours of films by the Jaccard similarity of their fans (users who like them).

Counting shared fans is a sparse matrix product. A self-join would shuffle a row for every pair of a
user's likes. Instead, films are hash-partitioned into blocks, and each pair of blocks (a tile) receives
just two film lists per user. A task counts a tile's co-occurrences in memory and returns each film's
top neighbours. The join is salted into slices for very active users, so no task builds all their pairs.

The few most active users, who may like nearly everything, are excluded from the lists. Each is encoded
as one bit of a per-film bitmask, ``mask``, so their cost is linear in their likes. Films that share
only masked users never co-occur in a tile. Among films with the same mask, those with the fewest fans
are the most similar, so only those need to be added as extra candidates.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    broadcast,
    ceil,
    col,
    collect_list,
    desc,
    explode,
    expr,
    least,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from reelyard.operators.ranking import top_n_per_group
from reelyard.operators.skew import join_skewed
from reelyard.session import (
    materialize,
    register_module_by_value,
    get_shuffle_partitions,
)

register_module_by_value(__name__)

_NEIGHBOUR_SCHEMA = (
    "movie_id bigint, similar_movie_id bigint, shared_fans bigint, similarity double"
)
_MASK_BITS = 6
_POPCOUNT_TABLE = np.array([mask.bit_count() for mask in range(1 << _MASK_BITS)])


def find_similar_films(
    likes: DataFrame,
    count: int = 5,
    min_shared: int = 2,
    work_per_tile: int = 2_000_000,
) -> DataFrame:
    """Return each film's ``count`` most similar films, given distinct ``(user_id, movie_id)`` likes.

    Ties are broken by lowest id. ``work_per_tile`` is the average number of co-occurrences a task
    processes at a time; it affects memory use and speed, but not the result.
    """
    likes = materialize(
        likes.select(col("user_id").cast("long"), col("movie_id").cast("long"))
    )
    masked_users, total_work, max_user_work = _estimate_user_workload(
        likes, work_per_tile
    )
    mask_bits = [
        F.max(when(col("user_id") == user_id, 1 << bit).otherwise(0))
        for bit, user_id in enumerate(masked_users)
    ]
    film_stats = likes.groupBy("movie_id").agg(
        F.count("*").alias("fans"), sum(mask_bits, lit(0)).alias("mask")
    )
    film_stats = film_stats.filter(col("fans") >= min_shared)

    unmasked_likes = join_skewed(
        likes.filter(~col("user_id").isin(masked_users)), film_stats, "movie_id"
    )
    needs_salting = max_user_work > work_per_tile
    unmasked_likes = (
        _with_slice_counts(unmasked_likes, likes, work_per_tile)
        if needs_salting
        else unmasked_likes.withColumn("slices", lit(1))
    )
    candidates = _candidates_from_tiles(
        unmasked_likes, total_work / work_per_tile, count, min_shared
    )
    if len(masked_users) >= min_shared:
        # Mask candidates count only masked users, so take the max to prefer a tile's result for the same pair.
        candidates_by_pair = candidates.union(
            _candidates_from_masks(film_stats, count, min_shared)
        ).groupBy("movie_id", "similar_movie_id")
        candidates = candidates_by_pair.agg(
            *(F.max(name).alias(name) for name in ("shared_fans", "similarity"))
        )
    top_neighbours = top_n_per_group(
        candidates, ["movie_id"], [desc("similarity"), "similar_movie_id"], count
    )
    return top_neighbours.select(
        "movie_id", "place", "similar_movie_id", "shared_fans", "similarity"
    )


def _estimate_user_workload(
    likes: DataFrame, work_per_tile: int
) -> tuple[list[int], float, float]:
    """Return the users to mask (each above ``work_per_tile``) and the other users' total and maximum co-occurrences."""
    user_work = likes.groupBy("user_id").agg((F.count("*") ** 2).alias("work"))
    sorted_work = (
        user_work.rollup("user_id")
        .agg(F.sum("work").alias("work"))
        .orderBy(desc("work"), "user_id")
    )
    work_by_user = dict(sorted_work.limit(_MASK_BITS + 2).collect())
    total_work = work_by_user.pop(None, 0)
    masked_users = [
        user_id for user_id, work in work_by_user.items() if work > work_per_tile
    ][:_MASK_BITS]
    total_work -= sum(work_by_user.pop(user_id) for user_id in masked_users)
    return masked_users, total_work, max(work_by_user.values(), default=0)


def _with_slice_counts(
    unmasked_likes: DataFrame, likes: DataFrame, work_per_tile: int
) -> DataFrame:
    """Add the salt factor ``slices``: the user's co-occurrence count divided by ``work_per_tile``, rounded up."""
    slice_counts = likes.groupBy("user_id").agg(
        ceil(F.count("*") ** 2 / work_per_tile).alias("slices")
    )
    skewed_users = materialize(slice_counts.filter(col("slices") > 1))
    return join_skewed(
        unmasked_likes, skewed_users, "user_id", "left", sample_from=likes
    ).fillna({"slices": 1})


def pair_block_lists(unmasked_likes: DataFrame, blocks: int) -> DataFrame:
    """Self-join each user's per-block film lists, returning one row per user, ``left_block`` and ``right_block``."""
    block = pmod(xxhash64("movie_id"), lit(blocks))
    slice_count = least("slices", lit(blocks))
    film_list = sort_array(collect_list(struct("movie_id", "fans", "mask")))
    block_lists = unmasked_likes.groupBy("user_id", slice_count, block).agg(film_list)
    left = block_lists.toDF("user_id", "slices", "left_block", "left").withColumn(
        "slice", expr("left_block % slices")
    )
    right = block_lists.toDF("user_id", "slices", "right_block", "right")
    replicated_right = right.withColumn(
        "slice", explode(sequence(lit(0), col("slices") - 1))
    )
    return left.drop("slices").join(
        replicated_right.drop("slices"), ["user_id", "slice"]
    )


def _candidates_from_tiles(
    unmasked_likes: DataFrame, tiles_needed: float, count: int, min_shared: int
) -> DataFrame:
    num_partitions = get_shuffle_partitions(unmasked_likes.sparkSession)
    return (
        pair_block_lists(
            unmasked_likes,
            blocks=math.ceil(math.sqrt(max(tiles_needed, 2 * num_partitions))),
        )
        .groupBy("left_block", "right_block", "left", "right")
        .agg(F.count("*").alias("users"))
        .repartition(num_partitions, "left_block", "right_block")
        .groupBy("left_block", "right_block")
        .applyInArrow(
            lambda tile: _top_neighbours_in_tile(tile, count, min_shared),
            _NEIGHBOUR_SCHEMA,
        )
    )


def _candidates_from_masks(
    film_stats: DataFrame, count: int, min_shared: int
) -> DataFrame:
    """Pair each film with the least-liked films of every mask sharing at least ``min_shared`` bits with its own."""
    least_liked = top_n_per_group(film_stats, ["mask"], ["fans", "movie_id"], count + 1)
    candidates = least_liked.withColumn(
        "for_mask", explode(sequence(lit(0), lit(len(_POPCOUNT_TABLE) - 1)))
    ).select(
        col("for_mask").alias("mask"),
        col("movie_id").alias("similar_movie_id"),
        col("fans").alias("their_fans"),
        bit_count(col("mask").bitwiseAND(col("for_mask")))
        .cast("long")
        .alias("shared_fans"),
    )
    # Safe to broadcast: there are at most count + 1 candidates per pair of masks, regardless of data size.
    pairs = film_stats.join(
        broadcast(candidates.filter(col("shared_fans") >= min_shared)), "mask"
    )
    similarity = col("shared_fans") / (
        col("fans") + col("their_fans") - col("shared_fans")
    )
    non_self_pairs = pairs.filter(col("movie_id") != col("similar_movie_id"))
    return non_self_pairs.select(
        "movie_id", "similar_movie_id", "shared_fans", similarity.alias("similarity")
    )


class _TileSide:
    """One side of a tile as flat arrays, with one entry per like and films indexed in id order."""

    def __init__(self, column: pa.ChunkedArray):
        film_lists = column.combine_chunks()
        ids, fan_counts, masks = (
            field.to_numpy() for field in film_lists.flatten().flatten()
        )
        self.lengths = film_lists.value_lengths().to_numpy().astype(np.int64)
        self.ids, first_idx, self.film = np.unique(
            ids, return_index=True, return_inverse=True
        )
        self.fans = fan_counts[first_idx]
        self.mask = masks[first_idx]


def _top_neighbours_in_tile(tile: pa.Table, count: int, min_shared: int) -> pa.Table:
    """Return each left film's most similar right films. An input row represents ``users`` users with identical lists."""
    left = _TileSide(tile["left"])
    right = _TileSide(tile["right"])
    num_right_films = len(right.ids)

    # Pair each left entry with every right entry in its row; each pair maps to a co-occurrence matrix cell.
    row_idx = np.repeat(np.arange(len(tile)), left.lengths)
    pair_counts = right.lengths[row_idx]
    list_ends = np.cumsum(right.lengths)[row_idx]
    right_entry_idx = np.arange(pair_counts.sum()) + np.repeat(
        list_ends - np.cumsum(pair_counts), pair_counts
    )
    cells, cell_idx = np.unique(
        np.repeat(left.film, pair_counts) * num_right_films
        + right.film[right_entry_idx],
        return_inverse=True,
    )
    left_idx, right_idx = np.divmod(cells, num_right_films)
    shared_fans = np.bincount(
        cell_idx, np.repeat(tile["users"].to_numpy()[row_idx], pair_counts)
    ).astype(np.int64)
    shared_fans += _POPCOUNT_TABLE[left.mask[left_idx] & right.mask[right_idx]]

    is_candidate = (shared_fans >= min_shared) & (
        left.ids[left_idx] != right.ids[right_idx]
    )
    left_idx = left_idx[is_candidate]
    right_idx = right_idx[is_candidate]
    shared_fans = shared_fans[is_candidate]
    similarity = shared_fans / (
        left.fans[left_idx] + right.fans[right_idx] - shared_fans
    )
    # Cells are already sorted by left_idx, so sorting within each left film preserves the group offsets.
    rank = np.arange(len(left_idx)) - np.searchsorted(left_idx, left_idx)
    top_idx = np.lexsort((right_idx, -similarity, left_idx))[rank < count]
    return pa.table(
        {
            "movie_id": left.ids[left_idx[top_idx]],
            "similar_movie_id": right.ids[right_idx[top_idx]],
            "shared_fans": shared_fans[top_idx],
            "similarity": similarity[top_idx],
        }
    )
