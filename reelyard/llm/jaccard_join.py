"""Exact Jaccard similarity self-join on document word shingles, using T-occurrence search.

1. Documents with identical shingle sets collapse into one *node*, so exact duplicates are never compared.
2. Nodes that share a prefix shingle (see ``shingles``) are grouped into a *cell*, keyed by the smallest node with that
   shingle. Near duplicates share dozens of prefix shingles but only one or two cells, so their sets are shuffled only
   once or twice.
3. A large cell is first searched against its most typical node, then against one block of that node's matches. Nodes
   that match these *pivots* are marked *settled*: they form one cluster and are not compared with each other. The cost
   of a cluster is therefore roughly its size, plus its outliers times the members that pass their size filter.
4. The rest of each cell is split into blocks, and each pair of blocks forms a *tile* of bounded size. A task indexes
   one block and probes it with the nodes of the other using DivideSkip (see ``tile_search``).
5. Instead of all matching pairs, a tile emits the smallest node reachable from each node within it. The connected
   components of these edges are the clusters.
"""

from __future__ import annotations

import math
from fractions import Fraction
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from reelyard.llm.identity import deduplicate_by_id, exclude_ids
from reelyard.llm.shingles import build_shingle_sets
from reelyard.llm.tile_search import TILE_RESULT_SCHEMA, PIVOT_BLOCK, search_tile
from reelyard.operators.components import connected_components
from reelyard.operators.prefilter import bloom_semi_join
from reelyard.operators.skew import join_skewed
from reelyard.session import materialize, get_shuffle_partitions

_MAX_BLOCK_SHINGLES = 400_000
_MAX_BLOCK_NODES = 1_024
_MIN_BLOCK_NODES = 48


def cluster_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    min_similarity: float = 0.8,
    count_links: bool = False,
) -> DataFrame:
    """Cluster documents by Jaccard similarity and return ``(doc_id, n_shingles, component_id)`` for each.

    A document's shingles are its distinct n-grams of ``shingle_words`` words after ASCII lower-casing; a shorter text
    is a single shingle. Shingles are compared by 64-bit hash. Two documents are linked if their Jaccard similarity,
    computed in exact arithmetic, is at least ``min_similarity``. ``component_id`` is the smallest id in the document's
    connected component.

    ``count_links`` adds ``n_links``, the number of links per document, including exact duplicates. This requires
    finding every link, so pivots are disabled and the cost grows with the number of links.

    Null, empty and blank texts have no shingles or links. Rows are deduplicated by id, keeping the text that sorts
    last. Rows with a null id are ignored. Empty input returns an empty result.
    """
    similarity = Fraction(min_similarity).limit_denominator(1_000_000)
    if shingle_words < 1 or not 0 < similarity <= 1:
        raise ValueError(
            "a shingle needs a word, and the similarity must be above 0 and at most 1"
        )
    sets = materialize(build_shingle_sets(docs, shingle_words, similarity))
    candidates = sets.filter(col("digest").isNotNull())
    nodes = materialize(
        candidates.groupBy("digest").agg(
            F.min("doc_id").alias("node"), F.count("*").alias("weight")
        )
    )
    edges = _find_links(
        candidates.withColumnRenamed("doc_id", "node"),
        nodes,
        similarity,
        use_pivots=not count_links,
    )

    components = connected_components(
        edges.select(col("node").alias("a"), col("reaches").alias("b"))
    )
    clusters = nodes.join(components, "node", "left").withColumn(
        "component_id", coalesce("component", "node")
    )
    singletons = sets.filter(col("digest").isNull()).withColumns(
        {"component_id": col("doc_id"), "n_links": lit(0)}
    )
    columns = ["doc_id", "n_shingles", "component_id"]
    if count_links:
        clusters = clusters.join(
            edges.groupBy("node").agg(F.sum("links").alias("links")), "node", "left"
        )
        clusters = clusters.withColumn(
            "n_links", zeroifnull("links") + col("weight") - 1
        )
        columns.append("n_links")
    clustered_docs = join_skewed(
        candidates.select("doc_id", "n_shingles", "digest"), clusters, "digest"
    )
    return clustered_docs.select(*columns).union(singletons.select(*columns))


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, min_similarity: float = 0.8
) -> DataFrame:
    """Keep one row of ``docs`` per ``cluster_near_duplicates`` cluster, choosing the smallest id.

    Rows with a null id are kept without being compared.
    """
    clusters = cluster_near_duplicates(docs, shingle_words, min_similarity)
    deduplicated = exclude_ids(
        deduplicate_by_id(docs), clusters.filter(col("doc_id") != col("component_id"))
    )
    return deduplicated.union(docs.filter(col("doc_id").isNull()))


def _find_links(
    sets: DataFrame, nodes: DataFrame, similarity: Fraction, use_pivots: bool
) -> DataFrame:
    cell_assignments = materialize(
        _assign_cells(sets.join(nodes, "node", "left_semi"), similarity)
    )
    node_cells = cell_assignments.groupBy("node").agg(
        collect_list(struct("cell", "max_partner")).alias("cells")
    )
    search = partial(
        _search,
        members=nodes.drop("digest").join(node_cells, "node"),
        sets=sets,
        similarity=similarity,
    )
    remaining = cell_assignments.withColumn("settled", lit(False))
    pivot_matches = []
    for assign_blocks in (
        (_block_by_centre_pivot, _block_by_settled_pivots) if use_pivots else ()
    ):
        pivot_matches.append(search(assign_blocks(remaining)))
        remaining = _filter_remaining_candidates(remaining, pivot_matches[-1])
    return reduce(DataFrame.union, pivot_matches, search(_block_all_pairs(remaining)))


def _assign_cells(sets: DataFrame, similarity: Fraction) -> DataFrame:
    """Return ``(cell, node, n_shingles, typicality, max_partner)`` for nodes that share a prefix shingle.

    ``max_partner`` is a positional filter bound: the size of the largest set a node can match through that cell. Two
    sets share no shingle rarer than their rarest common one, so the later it occurs in the prefix, the lower the bound.
    """
    numerator, denominator = similarity.as_integer_ratio()
    node_columns = ["node", "n_shingles", "typicality"]
    postings = sets.select(
        *node_columns, "n_shared", posexplode("prefix").alias("rarer", "shingle")
    )
    shingle_stats = postings.groupBy("shingle").agg(
        F.min("node").alias("cell"), F.count("*").alias("length")
    )
    cell_postings = join_skewed(
        postings, shingle_stats.filter(col("length") > 1).drop("length"), "shingle"
    )
    max_partner = expr(
        f"max((n_shared - rarer) * {numerator + denominator} div {numerator} - n_shingles)"
    )
    return cell_postings.groupBy("cell", *node_columns).agg(
        max_partner.alias("max_partner")
    )


def _filter_remaining_candidates(
    places: DataFrame, pivot_matches: DataFrame
) -> DataFrame:
    """Mark pivot matches as settled and keep nodes whose size allows a link in their cell, ignoring settled pairs."""
    linked = pivot_matches.select("cell", "node", lit(True).alias("linked")).distinct()
    marked = places.join(linked, ["cell", "node"], "left").withColumn(
        "settled", coalesce("linked", "settled")
    )
    size_bounds = marked.groupBy("cell").agg(
        F.min("n_shingles").alias("smallest"),
        F.max(when(~col("settled"), col("max_partner"))).alias("largest_wanted"),
    )
    size_filter = expr(
        "IF(settled, n_shingles <= largest_wanted, max_partner >= smallest)"
    )
    return materialize(
        join_skewed(marked, size_bounds, "cell", sample_from=places)
        .filter(size_filter)
        .select(*places.columns)
    )


def _block_count(places: DataFrame, condition: Column) -> Column:
    """Return a block count that fits each block in a task and, unless blocks get too small, fills all partitions."""
    target_blocks = math.ceil(
        2 * math.sqrt(get_shuffle_partitions(places.sparkSession))
    )
    n_nodes = count_if(condition)
    n_shingles = F.sum(when(condition, col("n_shingles")))
    parallel_blocks = least(n_nodes / _MIN_BLOCK_NODES, lit(target_blocks))
    return ceil(
        greatest(
            n_shingles / _MAX_BLOCK_SHINGLES,
            n_nodes / _MAX_BLOCK_NODES,
            parallel_blocks,
        )
    )


def _with_block_counts(places: DataFrame, cell_filter: str) -> DataFrame:
    """Keep nodes in cells matching ``cell_filter`` and add each cell's block counts and most typical node."""
    cell_stats = places.groupBy("cell").agg(
        _block_count(places, ~col("settled")).alias("open_blocks"),
        _block_count(places, col("settled")).alias("settled_blocks"),
        F.count("*").alias("nodes"),
        F.max(struct("typicality", "node"))["node"].alias("centre"),
    )
    return join_skewed(places, cell_stats.filter(cell_filter), "cell")


def _block_by_centre_pivot(places: DataFrame) -> DataFrame:
    return _block_by_pivots(
        _with_block_counts(places, "open_blocks > 1"), col("node") == col("centre")
    )


def _block_by_settled_pivots(places: DataFrame) -> DataFrame:
    with_counts = _with_block_counts(places, "open_blocks > 0 AND settled_blocks > 1")
    is_settled = col("settled")
    return _block_by_pivots(
        with_counts.filter(~is_settled | (_hash_to_block("settled_blocks") == 0)),
        is_settled,
    )


def _block_by_pivots(with_counts: DataFrame, is_pivot: Column) -> DataFrame:
    """Add each node's ``block`` and the blocks it is paired with (``meets``). The pivot block pairs with all others."""
    block = when(is_pivot, PIVOT_BLOCK).otherwise(_hash_to_block("open_blocks"))
    paired_blocks = when(is_pivot, _block_range(col("open_blocks"))).otherwise(
        array(lit(PIVOT_BLOCK))
    )
    return with_counts.withColumns({"block": block, "meets": paired_blocks})


def _block_all_pairs(places: DataFrame) -> DataFrame:
    """Add each node's ``block`` and the blocks it is paired with (``meets``), skipping only pairs of settled blocks."""
    is_settled = col("settled")
    open_blocks = col("open_blocks")
    block = when(is_settled, open_blocks + _hash_to_block("settled_blocks")).otherwise(
        _hash_to_block("open_blocks")
    )
    paired_blocks = _block_range(
        open_blocks + when(is_settled, 0).otherwise(col("settled_blocks"))
    )
    return _with_block_counts(places, "open_blocks > 0 AND nodes > 1").withColumns(
        {"block": block, "meets": paired_blocks}
    )


def _hash_to_block(count: str) -> Column:
    return pmod(xxhash64("node"), greatest(count, lit(1)))


def _block_range(count: Column) -> Column:
    return sequence(lit(0), count - 1)


def _search(
    assigned: DataFrame, members: DataFrame, sets: DataFrame, similarity: Fraction
) -> DataFrame:
    assigned = materialize(
        assigned.select("cell", "node", "n_shingles", "max_partner", "block", "meets")
    )
    tiles = (
        assigned.join(members, "node")
        .join(
            bloom_semi_join(sets.select("node", "shingles"), assigned, "node"), "node"
        )
        .withColumn("other", explode("meets"))
        .withColumns(
            {"low": least("block", "other"), "high": greatest("block", "other")}
        )
        .drop("meets", "other")
    )
    # Tile search is CPU-bound, so fix the partition count to stop Spark from coalescing small partitions.
    tile_key = ["cell", "low", "high"]
    repartitioned = tiles.repartition(
        get_shuffle_partitions(tiles.sparkSession), *tile_key
    )
    return materialize(
        repartitioned.groupBy(*tile_key).applyInArrow(
            lambda tile: search_tile(tile, similarity), TILE_RESULT_SCHEMA
        )
    )
