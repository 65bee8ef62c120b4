"""Connected components by randomised contraction.

Each step merges every node into the minimum of itself and its neighbours under some ordering. With a
random ordering the graph shrinks by a constant factor on average regardless of topology, so even a long
chain takes only a logarithmic number of steps (Boegeholz, Brand and Todor, "In-database connected
component analysis", 2020). Each ordering is reused for a few steps to fully contract stars and cliques.
The first ordering is by node id, since callers usually link each group to its lowest id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from reelyard.operators.skew import join_skewed
from reelyard.session import materialize

_STEPS_PER_ORDER = 3


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, component, component_size)`` for the undirected ``edges`` ``(a, b)``, ignoring self-loops.

    Each component is identified by its lowest node id.
    """
    contractions = []
    edges = _normalise_edges(edges)
    while not contractions or not edges.isEmpty():
        node_mapping = materialize(
            _find_min_neighbours(edges, order=len(contractions) // _STEPS_PER_ORDER)
        )
        contractions.append(node_mapping)
        edges = _normalise_edges(
            _relabel_nodes(
                _relabel_nodes(edges, "a", node_mapping),
                "b",
                node_mapping,
                sample_from=edges,
            )
        )
    labels = contractions.pop()
    for node_mapping in reversed(contractions):
        labels = materialize(_relabel_nodes(node_mapping, "component", labels))
    component_stats = labels.groupBy("component").agg(
        F.min("node").alias("lowest"), count("*").alias("component_size")
    )
    labels_with_stats = join_skewed(labels, component_stats, "component")
    return labels_with_stats.select(
        "node", col("lowest").alias("component"), "component_size"
    )


def _normalise_edges(edges: DataFrame) -> DataFrame:
    ordered_edges = edges.select(
        least("a", "b").cast("long").alias("a"),
        greatest("a", "b").cast("long").alias("b"),
    )
    return materialize(ordered_edges.filter(col("a") != col("b")).distinct())


def _find_min_neighbours(edges: DataFrame, order: int) -> DataFrame:
    def sort_key(node_col: str) -> Column:
        return xxhash64(node_col, lit(order)) if order else col(node_col)

    min_endpoint = when(sort_key("a") < sort_key("b"), col("a")).otherwise(col("b"))
    candidates = edges.select(
        explode(array("a", "b")).alias("node"), min_endpoint.alias("offer")
    )
    return candidates.groupBy("node").agg(
        min_by("offer", sort_key("offer")).alias("component")
    )


def _relabel_nodes(
    df: DataFrame, column: str, labels: DataFrame, sample_from: DataFrame | None = None
) -> DataFrame:
    """Replace each node in ``column`` with its component from ``labels``, leaving unmatched nodes unchanged."""
    lookup = labels.select("node", "component").toDF(column, "_label")
    joined = join_skewed(df, lookup, column, "left", sample_from)
    return joined.withColumn(column, coalesce("_label", column)).select(*df.columns)
