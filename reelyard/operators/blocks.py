"""Block-partitioned linear propagation between users and films, shuffling arrays instead of keyed rows.

Users and films are each hash-partitioned into blocks, and the edges between two blocks are packed into
a tile: one row of arrays. A user block holds all edges of its users, so user values are never shuffled.
Both blocks of a tile store its films in the same order, so they can exchange value arrays without ids.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod

from reelyard.session import (
    materialize,
    settings,
    register_module_by_value,
    get_shuffle_partitions,
    get_rows_per_task,
)

register_module_by_value(__name__)

# Rows-per-task multiplier: a packed edge uses a fraction of the memory of a hash table row.
_PACKING = 8
_ROUNDS_PER_CHECKPOINT = 10
_TILE_KEYS = ("user_block", "film_block")


def block_count(edges: DataFrame) -> int | None:
    """Return the number of blocks needed for the edges, or None if user skew would make a block too large."""
    spark = edges.sparkSession
    block_capacity = _PACKING * get_rows_per_task(spark)
    edge_count = edges.count()
    blocks = max(
        min(get_shuffle_partitions(spark), spark.sparkContext.defaultParallelism),
        math.ceil(edge_count / block_capacity),
    )
    oversized_blocks = (
        edges.groupBy(_hash_to_block("user_id", blocks))
        .count()
        .filter(col("count") > 2 * block_capacity)
    )
    return (
        blocks
        if edge_count <= 2 * block_capacity or oversized_blocks.isEmpty()
        else None
    )


def propagate_in_blocks(
    edges: DataFrame,
    films: DataFrame,
    dampings: Sequence[float],
    times: int,
    blocks: int,
) -> DataFrame:
    """Run the block-partitioned implementation of ``RatingGraph.propagate`` for one or more iterations."""
    value_cols = [f"value_{i}" for i in range(len(dampings))]
    coefficient_cols = [
        f"{prefix}_{i}" for prefix in ("base", "factor") for i in range(len(dampings))
    ]
    id_type = dict(edges.dtypes)["movie_id"]
    message_schema = _tile_schema(**dict.fromkeys(value_cols, "double"))

    def partition_by_block(df: DataFrame, block_col: str) -> DataFrame:
        return df.repartitionById(blocks, col(block_col)).sortWithinPartitions(
            block_col
        )

    def apply_cogrouped(
        messages: DataFrame,
        tiles: DataFrame,
        block_col: str,
        func: Callable,
        schema: str,
    ) -> DataFrame:
        return (
            partition_by_block(messages, block_col)
            .groupBy(block_col)
            .cogroup(tiles.groupBy(block_col))
            .applyInArrow(func, schema)
        )

    def run_user_step(messages: pa.Table, tiles: pa.Table) -> pa.Table:
        return _user_step(messages, tiles, dampings)

    user_block = _hash_to_block("user_id", blocks)
    film_block = _hash_to_block("movie_id", blocks)
    block_edges = edges.selectExpr(
        "user_id", "movie_id", "double(weight) AS weight", "double(base) AS base"
    )
    block_edges = block_edges.repartitionById(blocks, user_block).withColumns(
        dict(zip(_TILE_KEYS, (user_block, film_block)))
    )
    edge_tile_schema = _tile_schema(
        movie_id=id_type, degree="int", user="int", weight="double", base="double"
    )
    film_tile_schema = _tile_schema(
        movie_id=id_type,
        film="int",
        **dict.fromkeys(value_cols + coefficient_cols, "double"),
    )

    # Disable AQE: replanning an iteration would only disrupt the partitioning of the cached tiles.
    fixed_partitioning_conf = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.shuffle.partitions": str(blocks),
    }
    with settings(edges.sparkSession, fixed_partitioning_conf):
        edge_tiles = materialize(block_edges.mapInArrow(_pack_edges, edge_tile_schema))
        tile_film_ids = partition_by_block(
            edge_tiles.select(*_TILE_KEYS, "movie_id"), "film_block"
        )
        film_params = films.select(
            film_block.alias("film_block"), "movie_id", *value_cols, *coefficient_cols
        )
        film_tiles = materialize(
            apply_cogrouped(
                film_params, tile_film_ids, "film_block", _pack_films, film_tile_schema
            )
        )
        user_side_tiles = partition_by_block(
            edge_tiles.drop("movie_id"), "user_block"
        ).cache()
        film_side_tiles = partition_by_block(
            film_tiles.drop(*value_cols), "film_block"
        ).cache()
        try:
            sums = apply_cogrouped(
                film_tiles.select(*_TILE_KEYS, *value_cols),
                user_side_tiles,
                "user_block",
                run_user_step,
                message_schema,
            )
            for iteration in range(1, times):
                film_values = apply_cogrouped(
                    sums, film_side_tiles, "film_block", _film_step, message_schema
                )
                if iteration % _ROUNDS_PER_CHECKPOINT == 0:
                    film_values = materialize(film_values)
                sums = apply_cogrouped(
                    film_values,
                    user_side_tiles,
                    "user_block",
                    run_user_step,
                    message_schema,
                )
            result_schema = ", ".join(
                [
                    f"movie_id {id_type}",
                    *(f"{value_col} double" for value_col in value_cols),
                ]
            )
            return materialize(
                apply_cogrouped(
                    sums, film_side_tiles, "film_block", _last_film_step, result_schema
                )
            )
        finally:
            user_side_tiles.unpersist()
            film_side_tiles.unpersist()


def _hash_to_block(column: str, blocks: int) -> Column:
    return pmod(F.hash(column), lit(blocks))


def _tile_schema(**element_types: str) -> str:
    array_fields = (
        f"{name} array<{element_type}>" for name, element_type in element_types.items()
    )
    return ", ".join([*(f"{block_col} int" for block_col in _TILE_KEYS), *array_fields])


def _pack_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pack one user block into tiles. Edges are grouped by film, ``degree`` per film; user indices are block-local."""
    batches = [batch for batch in batches if batch.num_rows]
    if not batches:
        return
    edges = pa.Table.from_batches(batches)
    sort_order = np.lexsort(
        (edges["movie_id"].to_numpy(), edges["film_block"].to_numpy())
    )

    def get_sorted_column(name: str) -> np.ndarray:
        return edges[name].to_numpy()[sort_order]

    film_ids = get_sorted_column("movie_id")
    first_edge_idx = np.flatnonzero(np.append(True, film_ids[1:] != film_ids[:-1]))
    film_blocks, edge_offsets = np.unique(
        get_sorted_column("film_block"), return_index=True
    )
    film_offsets = np.searchsorted(first_edge_idx, edge_offsets)
    user_idx = np.unique(get_sorted_column("user_id"), return_inverse=True)[1].astype(
        np.int32
    )
    tiles = {
        "user_block": np.full_like(film_blocks, edges["user_block"][0].as_py()),
        "film_block": film_blocks,
        "movie_id": _to_list_array(film_ids[first_edge_idx], film_offsets),
        "degree": _to_list_array(
            np.diff(first_edge_idx, append=len(film_ids)).astype(np.int32), film_offsets
        ),
        "user": _to_list_array(user_idx, edge_offsets),
        "weight": _to_list_array(get_sorted_column("weight"), edge_offsets),
        "base": _to_list_array(get_sorted_column("base"), edge_offsets),
    }
    yield from pa.table(tiles).to_batches(max_chunksize=1)


def _pack_films(films: pa.Table, tiles: pa.Table) -> pa.Table:
    """Build one film block's tiles with each film's values, coefficients and block-local index (``film``)."""
    film_ids = pc.list_flatten(tiles["movie_id"])
    film_idx = pc.index_in(film_ids, films["movie_id"].combine_chunks()).to_numpy()
    film_params = films.drop_columns(["film_block", "movie_id"])
    arrays = {
        name: film_params[name].to_numpy()[film_idx].astype(float)
        for name in film_params.column_names
    }
    return _split_into_tiles(
        tiles, "movie_id", {"movie_id": film_ids.to_numpy(), "film": film_idx, **arrays}
    )


def _user_step(
    film_values: pa.Table, tiles: pa.Table, dampings: Sequence[float]
) -> pa.Table:
    """Compute this block's user values from the film values and return their weighted sum per film."""
    film_values, tiles = film_values.sort_by("film_block"), tiles.sort_by("film_block")
    degree, user_idx, weight, base = (
        _flatten_column(tiles, name) for name in ("degree", "user", "weight", "base")
    )
    film_idx = np.repeat(np.arange(len(degree)), degree)
    user_bases = np.bincount(user_idx, base)
    user_weights = np.bincount(user_idx, weight)
    sums = {}
    for i, damping in enumerate(dampings):
        weighted_sums = np.bincount(
            user_idx, weight * _flatten_column(film_values, f"value_{i}")[film_idx]
        )
        user_values = (user_bases + weighted_sums) / (user_weights + damping)
        sums[f"value_{i}"] = np.bincount(film_idx, weight * user_values[user_idx])
    return _split_into_tiles(tiles, "degree", sums)


def _film_step(sums: pa.Table, tiles: pa.Table) -> pa.Table:
    """Return the updated film values, with one tile per user block that references them."""
    tiles = tiles.sort_by("user_block")
    return _split_into_tiles(
        tiles, "film", _compute_film_values(sums.sort_by("user_block"), tiles)
    )


def _last_film_step(sums: pa.Table, tiles: pa.Table) -> pa.Table:
    """Return the updated film values, with one row per film."""
    tiles = tiles.sort_by("user_block")
    columns = {
        "movie_id": _flatten_column(tiles, "movie_id"),
        **_compute_film_values(sums.sort_by("user_block"), tiles),
    }
    return pa.table(columns).take(
        np.unique(_flatten_column(tiles, "film"), return_index=True)[1]
    )


def _compute_film_values(sums: pa.Table, tiles: pa.Table) -> dict[str, np.ndarray]:
    film_idx = _flatten_column(tiles, "film")
    values = {}
    for i in range(sums.num_columns - len(_TILE_KEYS)):
        weighted_sums = np.bincount(film_idx, _flatten_column(sums, f"value_{i}"))[
            film_idx
        ]
        values[f"value_{i}"] = (
            _flatten_column(tiles, f"base_{i}")
            + _flatten_column(tiles, f"factor_{i}") * weighted_sums
        )
    return values


def _flatten_column(tiles: pa.Table, name: str) -> np.ndarray:
    return pc.list_flatten(tiles[name]).to_numpy()


def _to_list_array(values: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        np.append(offsets, len(values)).astype(np.int32), pa.array(values)
    )


def _split_into_tiles(
    tiles: pa.Table, model: str, arrays: dict[str, np.ndarray]
) -> pa.Table:
    """Split flat ``arrays`` into per-tile lists, using the list lengths of the column named by ``model``."""
    lengths = pc.list_value_length(tiles[model]).to_numpy()
    list_columns = {
        name: _to_list_array(values, np.cumsum(lengths) - lengths)
        for name, values in arrays.items()
    }
    return pa.table(
        {block_col: tiles[block_col] for block_col in _TILE_KEYS} | list_columns
    )
