"""Batch approximate nearest neighbour search over a table of vectors, using Euclidean distance.

The index is a kd-tree over random projections (see ``projected_index``). Its top levels are fitted on a sample and
partition the space into *regions*; each region's subtree is built in a task. A query searches its home region first.
Its k-th neighbour distance then determines, by the same chi-square test, which other regions to probe and how deeply.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    arrow_udf,
    broadcast,
    ceil,
    count,
    exists,
    explode,
    forall,
    lit,
    pmod,
    sequence,
    size,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.pandas.types import from_arrow_schema

from reelyard.llm.arrays import to_list_array, lengths_to_offsets
from reelyard.llm.projected_index import ProjectedIndex, Projection, Regions
from reelyard.operators.ranking import top_n_per_group
from reelyard.session import (
    materialize,
    register_module_by_value,
    get_shuffle_partitions,
)

register_module_by_value(__name__)

# Approximate components per task (16 MB), for vectors and queries each. Regions shrink if partitions would be idle.
_MAX_COMPONENTS = 1 << 21
_MIN_REGION_COMPONENTS = 1 << 18
_SAMPLES_PER_REGION = 16
_ROUTING_BATCH_SIZE = 64

_RESULT_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    confidence: float = 0.98,
    num_projections: int = 12,
    sample_rows: int = 262_144,
    seed: int = 0,
) -> DataFrame:
    """Return ``(query_id, rank, vec_id, score)`` for the approximate ``k`` nearest ``vectors`` to each query.

    Both inputs have ``vec_id`` and ``embedding`` columns, and a query never matches its own id. ``score`` is the exact
    distance in double precision; ties are broken by the smaller id. Regions are fitted on about ``sample_rows``
    vectors, but all vectors are searchable and there is no fixed candidate limit: each true neighbour is found with
    probability at least ``confidence``.

    Rows with a null id are dropped, as are vectors that are null, empty, zero or contain a null or non-finite value.
    Rows are deduplicated by id, keeping the vector that sorts last. Vectors of different dimensions are never compared.
    A query with fewer than ``k`` candidates returns all of them, and empty input yields an empty result.
    """
    if k < 1 or num_projections < 1 or not 0 < confidence < 1:
        raise ValueError(
            "k and projections must be positive, and the confidence between 0 and 1"
        )
    projection = Projection.with_confidence(confidence, num_projections, seed)
    # Ties are broken by the smaller id, so only the first k + 1 duplicates of a vector can appear in a result.
    stored = materialize(
        top_n_per_group(
            _filter_valid_vectors(vectors), ["embedding"], ["vec_id"], k + 1
        ).drop("place")
    )
    regions_within = _make_router(
        _fit_regions(stored, projection, sample_rows), projection
    )
    home_region = regions_within(lit(None).cast("double"))[0]
    stored, query_df = (
        materialize(df.withColumn("region", home_region))
        for df in (stored, _filter_valid_vectors(queries))
    )

    home_matches = materialize(
        _search(stored, query_df.withColumn("radius", lit(math.inf)), projection, k)
    )
    radii = (
        _select_top_k(home_matches, k)
        .where(F.col("rank") == k)
        .selectExpr("query_id AS vec_id", "score AS radius")
    )
    radius_queries = query_df.join(radii, "vec_id", "left").fillna({"radius": math.inf})
    other_regions = array_except(regions_within(F.col("radius")), array("region"))
    probes = materialize(radius_queries.withColumn("region", other_regions)).withColumn(
        "region", explode("region")
    )
    return _select_top_k(home_matches.union(_search(stored, probes, projection, k)), k)


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    is_finite = forall("embedding", lambda x: F.abs(x.cast("double")) < math.inf)
    valid_df = df.where(
        F.col("vec_id").isNotNull() & is_finite & exists("embedding", lambda x: x != 0)
    )
    deduped = valid_df.groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(
        F.max("embedding").alias("embedding")
    )
    return deduped.withColumn("length", size("embedding"))


def _select_top_k(matches: DataFrame, k: int) -> DataFrame:
    ranked = top_n_per_group(matches, ["query_id"], ["score", "vec_id"], k)
    return ranked.select("query_id", F.col("place").alias("rank"), "vec_id", "score")


def _fit_regions(
    stored: DataFrame, projection: Projection, sample_rows: int
) -> Regions:
    """Fit the regions on a sample, collecting only its low-dimensional projections to the driver."""
    num_rows, num_components = stored.agg(
        count("*"), zeroifnull(F.sum("length"))
    ).first()
    parallelism = min(
        get_shuffle_partitions(stored.sparkSession),
        num_components // _MIN_REGION_COMPONENTS,
    )
    target_regions = max(math.ceil(num_components / _MAX_COMPONENTS), parallelism)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            pa.record_batch({"value": projection.of_lists(batch["embedding"]).ravel()})
            for batch in batches
        )

    sample = stored.where(
        pmod(xxhash64("vec_id"), max(num_rows, 1)) < sample_rows
    ).select("embedding")
    points = (
        sample.mapInArrow(project, "value double")
        .toArrow()["value"]
        .to_numpy()
        .reshape(-1, projection.dimensions)
    )
    return Regions(points, min(target_regions, len(points) // _SAMPLES_PER_REGION))


def _make_router(
    regions: Regions, projection: Projection
) -> Callable[[Column], Column]:
    """Build a UDF listing candidate regions within a radius of ``embedding``. A null radius gives its home region."""

    def route(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for embeddings, radii in batches:
            points = projection.of_lists(embeddings)
            bounds = projection.reach(points, radii.to_numpy(zero_copy_only=False))
            for start in range(0, len(points), _ROUTING_BATCH_SIZE):
                chunk = slice(start, start + _ROUTING_BATCH_SIZE)
                rows, region_ids = regions.within(points[chunk], bounds[chunk])
                yield to_list_array(
                    region_ids.astype(np.int32), lengths_to_offsets(np.bincount(rows))
                )

    return partial(arrow_udf(route, "array<int>"), F.col("embedding"))


def _search(
    stored: DataFrame, probes: DataFrame, projection: Projection, k: int
) -> DataFrame:
    """Run the queries routed to each region. Oversized regions are split into vector shards and query blocks."""
    combined = stored.unionByName(probes, allowMissingColumns=True)
    is_query = F.col("radius").isNotNull()
    sides = {"shard": ~is_query, "block": is_query}
    splits = [
        ceil(F.sum(when(cond, F.col("length"))) / _MAX_COMPONENTS).alias(col)
        for col, cond in sides.items()
    ]
    # Safe to broadcast: there are no more regions than sampled rows.
    tiles = combined.join(
        broadcast(combined.groupBy("region").agg(*splits).dropna()), "region"
    )
    for col, cond in sides.items():
        hashed_split = array(pmod(xxhash64("vec_id"), col))
        all_splits = sequence(lit(0), F.col(col) - 1)
        tiles = tiles.withColumn(
            col, explode(when(cond, hashed_split).otherwise(all_splits))
        )
    tile_keys = ["region", "length", *sides]
    groups = tiles.repartition(
        get_shuffle_partitions(combined.sparkSession), *tile_keys
    ).groupBy(*tile_keys)
    return groups.applyInArrow(
        lambda tile: _search_tile(tile, projection, k),
        from_arrow_schema(_RESULT_SCHEMA),
    )


def _search_tile(tile: pa.Table, projection: Projection, k: int) -> pa.Table:
    tile = tile.sort_by("vec_id")
    ids = tile["vec_id"].to_numpy()
    radii = tile["radius"].to_numpy()
    matrix = (
        tile["embedding"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .astype(np.float64)
        .reshape(len(tile), -1)
    )
    vector_rows = np.flatnonzero(np.isnan(radii))
    query_rows = np.flatnonzero(~np.isnan(radii))
    if not len(vector_rows) or not len(query_rows):
        return _RESULT_SCHEMA.empty_table()
    index = ProjectedIndex(ids[vector_rows], matrix[vector_rows], projection)
    neighbour_ids, scores, _ = zip(
        *(index.search(ids[row], matrix[row], k, radii[row]) for row in query_rows)
    )
    query_ids = np.repeat(
        ids[query_rows], [len(neighbours) for neighbours in neighbour_ids]
    )
    return pa.table(
        [query_ids, np.concatenate(neighbour_ids), np.concatenate(scores)],
        schema=_RESULT_SCHEMA,
    )
