"""Per-task similarity search for the Jaccard join. A tile holds the nodes from two blocks of the same cell."""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reelyard.llm.t_occurrence import InvertedIndex
from reelyard.session import register_module_by_value

register_module_by_value(__name__)

PIVOT_BLOCK = -1
TILE_RESULT_SCHEMA = "cell bigint, node bigint, reaches bigint, links bigint"


def search_tile(tile: pa.Table, similarity: Fraction) -> pa.Table:
    """Build an inverted index on block ``high`` and probe it with block ``low``.

    For each matched node, returns the smallest node id in its connected component within the tile (``reaches``) and
    the number of documents that its matches represent (``links``).
    """
    numerator, denominator = similarity.as_integer_ratio()
    nodes, weights, sizes, blocks = (
        tile[name].to_numpy() for name in ("node", "weight", "n_shingles", "block")
    )
    cell, low_block, high_block = (
        tile[name][0].as_py() for name in ("cell", "low", "high")
    )
    query_rows = np.flatnonzero(blocks == low_block)
    indexed_rows = np.flatnonzero(blocks == high_block)

    is_eligible = _passes_size_filter(sizes, tile["max_partner"].to_numpy())
    if low_block != PIVOT_BLOCK:
        is_eligible &= ~_compared_in_earlier_cell(
            tile["cells"].combine_chunks(), sizes, cell
        )
    is_eligible = (
        np.tril(is_eligible, -1)
        if low_block == high_block
        else is_eligible[np.ix_(query_rows, indexed_rows)]
    )

    component_ids = nodes.copy()
    link_counts = np.zeros(len(nodes), np.int64)
    shingle_sets = [
        np.frombuffer(packed, np.uint64) for packed in tile["shingles"].to_pylist()
    ]
    index = (
        InvertedIndex([shingle_sets[row] for row in indexed_rows])
        if is_eligible.any()
        else None
    )
    for position in np.flatnonzero(is_eligible.any(axis=1)):
        query_row = query_rows[position]
        min_overlaps = -(
            -numerator
            * (sizes[query_row] + sizes[indexed_rows])
            // (numerator + denominator)
        )
        candidates, overlaps = index.divide_skip(
            shingle_sets[query_row],
            int(min_overlaps[is_eligible[position]].min()),
            is_eligible[position],
        )
        matched_rows = indexed_rows[candidates[overlaps >= min_overlaps[candidates]]]
        link_counts[matched_rows] += weights[query_row]
        link_counts[query_row] += weights[matched_rows].sum()
        components_to_merge = set(
            component_ids[np.append(matched_rows, query_row)].tolist()
        )
        component_ids[np.isin(component_ids, list(components_to_merge))] = min(
            components_to_merge
        )
    return pa.table(
        {
            "cell": tile["cell"],
            "node": nodes,
            "reaches": component_ids,
            "links": link_counts,
        }
    ).filter(link_counts > 0)


def _passes_size_filter(sizes: np.ndarray, max_match_sizes: np.ndarray) -> np.ndarray:
    return (sizes[:, None] <= max_match_sizes) & (sizes <= max_match_sizes[:, None])


def _compared_in_earlier_cell(
    cells: pa.ListArray, sizes: np.ndarray, cell: int
) -> np.ndarray:
    """Return a mask of the node pairs compared in a cell with a lower id. Skipping them counts each link once."""
    rows = pc.list_parent_indices(cells).to_numpy()
    cell_ids, max_match_sizes = (
        field.to_numpy() for field in cells.flatten().flatten()
    )
    earlier_cell_ids, node_counts = np.unique(
        cell_ids[cell_ids < cell], return_counts=True
    )
    already_compared = np.zeros((len(cells), len(cells)), bool)
    for cell_id in earlier_cell_ids[node_counts > 1]:
        cell_rows = rows[cell_ids == cell_id]
        already_compared[np.ix_(cell_rows, cell_rows)] |= _passes_size_filter(
            sizes[cell_rows], max_match_sizes[cell_ids == cell_id]
        )
    return already_compared
