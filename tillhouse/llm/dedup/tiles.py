"""Find connected components among nodes that share a posting list, without a row per pair.

Nodes are compared in tiles of bounded size, each of which emits at most one edge per node. The
first phase compares nodes assigned to the same central node, their `family`, which resolves a
duplicate group of any size in linear time. In the second phase, for each list that still spans
several components, nodes outside its largest component (flagged `stray`) are compared with all of
its members.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.dedup.sketches import SimilarityConfig, merge_linked_labels
from tillhouse.operators.components import with_components
from tillhouse.operators.lookup import lookup_join
from tillhouse.runtime.scratch import materialize, materialize_with_count

# When sizing blocks, a set counts as one extra node for every this many shingles.
_SHINGLES_PER_NODE = 2_048


def find_linked_components(
    lists: DataFrame,
    sizes: DataFrame,
    add_shingles: Callable[[DataFrame], DataFrame],
    similarity: SimilarityConfig,
    block_nodes: int,
) -> DataFrame:
    """Return the `component` of each indexed `node`, connecting similar nodes that share a list.

    Args:
        lists: Materialized postings with `value`, `node` and `centrality`.
        sizes: Materialized rows of `node` and its set `size`, for every node in `lists`.
        add_shingles: Adds the `shingles` of each `node` to a materialized DataFrame.
        similarity: Settings that determine when two sets match.
        block_nodes: The mean number of nodes in a full block. A tile is one or two blocks.
    """
    members = materialize(
        _assign_blocks(_families(lists, sizes), ["family"], block_nodes), "families"
    )
    tile_nodes = members.selectExpr(
        "block AS tile", "explode(array(node, family)) AS node"
    ).distinct()
    tile_sets = add_shingles(materialize(tile_nodes, "placed")).withColumn(
        "side", F.lit(0)
    )
    edges = _find_tile_edges(
        tile_sets.withColumn("component", F.col("node")), similarity
    )
    members = _merge_components(members.withColumn("component", F.col("node")), edges)

    unresolved, count = materialize_with_count(
        _unresolved_postings(lists, members), "unsettled"
    )
    if count:
        nodes = _reassign_unresolved_blocks(unresolved, members, block_nodes)
        # A node appears in many tiles here, so compute its shingle set once before replicating it.
        sets = materialize(add_shingles(nodes.select("node")), "unsettled-sets")
        tile_sets = lookup_join(
            materialize(_stray_tiles(unresolved, nodes), "placed"), sets
        )
        edges, count = materialize_with_count(
            _find_tile_edges(tile_sets, similarity), "links"
        )
    return (_merge_components(members, edges) if count else members).select(
        "node", "component"
    )


def _families(lists: DataFrame, sizes: DataFrame) -> DataFrame:
    """Return each `node` with its `size` and `family`, the most central node in any of its lists."""
    centers = lists.groupBy("value").agg(
        F.max(F.struct("centrality", "node")).alias("head")
    )
    with_centers = lookup_join(lists.select("value", "node"), centers)
    families = with_centers.groupBy("node").agg(F.max("head").node.alias("family"))
    return materialize(families.join(sizes.select("node", "size"), "node"), "heads")


def _assign_blocks(
    nodes: DataFrame, group_cols: list[str], block_nodes: int
) -> DataFrame:
    """Hash-partition each group into blocks, scaling the block count by node count and set size."""
    weight = F.sum(1 + F.floor(F.col("size") / _SHINGLES_PER_NODE))
    block_counts = nodes.groupBy(*group_cols).agg(
        F.ceil(weight / block_nodes).alias("blocks")
    )
    block_id = F.xxhash64(*group_cols, F.pmod(F.xxhash64("node"), "blocks"))
    return lookup_join(nodes, block_counts).withColumn("block", block_id).drop("blocks")


def _unresolved_postings(lists: DataFrame, members: DataFrame) -> DataFrame:
    """Return `value`, `node` and `stray` for posting lists that may contain undiscovered matches."""
    postings = lookup_join(
        lists.select("value", "node"), members.select("node", "component", "block")
    )
    component_stats = postings.groupBy("value", "component").agg(
        F.count("*").alias("nodes"),
        F.min("block").alias("first"),
        F.max("block").alias("last"),
    )
    unresolved = (
        component_stats.groupBy("value")
        .agg(
            F.max(F.struct("nodes", "component")).component.alias("main"),
            F.expr("count(*) > 1 AND min(first) < max(last) AS is_open"),
        )
        .filter("is_open")
    )
    joined = lookup_join(postings, materialize(unresolved, "open-lists"), like=lists)
    return joined.selectExpr("value", "node", "component <> main AS stray")


def _reassign_unresolved_blocks(
    unresolved: DataFrame, members: DataFrame, block_nodes: int
) -> DataFrame:
    """Assign a new `block` to nodes in unresolved lists, keeping `stray` nodes in separate blocks."""
    nodes = (
        unresolved.groupBy("node")
        .agg(F.max("stray").alias("strays"))
        .join(members, "node")
    )
    return materialize(
        _assign_blocks(nodes, ["family", "strays"], block_nodes), "stray-blocks"
    )


def _stray_tiles(unresolved: DataFrame, nodes: DataFrame) -> DataFrame:
    """Build a tile for each pair of blocks that share a list in which either has a `stray` node.

    Each block is one `side` of the tile. A block with `stray` nodes also forms its own tile, which
    is the only one where its nodes are compared with each other.
    """
    postings = lookup_join(unresolved, nodes.select("node", "block"))
    postings = postings.groupBy("value", "block").agg(F.max("stray").alias("stray"))
    postings = materialize(postings, "listed-blocks")
    block_pairs = lookup_join(
        postings, postings.filter("stray").selectExpr("value", "block AS other")
    )
    tiles = block_pairs.selectExpr(
        "array_distinct(sort_array(array(block, other))) AS blocks"
    ).distinct()
    sides = tiles.selectExpr(
        "xxhash64(blocks) AS tile", "posexplode(blocks) AS (side, block)"
    )
    sides = materialize(sides, "tiles")
    return lookup_join(sides, nodes.select("block", "node", "component")).drop("block")


def _find_tile_edges(tile_sets: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return component edges (`a`, `b`) from rows of `tile`, `side`, `component` and `shingles`."""

    def compute_edges(tile: pa.Table) -> pa.Table:
        old_labels = tile["component"].to_numpy()
        sides = tile["side"].to_numpy()
        new_labels = merge_linked_labels(
            tile["shingles"].combine_chunks(), old_labels, similarity, sides
        )
        changed_labels, first_indices = np.unique(
            old_labels[old_labels != new_labels], return_index=True
        )
        return pa.table(
            {
                "a": changed_labels,
                "b": new_labels[old_labels != new_labels][first_indices],
            }
        )

    return (
        tile_sets.drop("node")
        .groupBy("tile")
        .applyInArrow(compute_edges, "a bigint, b bigint")
    )


def _merge_components(members: DataFrame, edges: DataFrame) -> DataFrame:
    """Relabel each member's `component` with the smallest component id reachable through `edges`."""
    mapping = with_components(members.selectExpr("component AS id").distinct(), edges)
    mapping = mapping.filter("id <> component").selectExpr(
        "id AS component", "component AS merged"
    )
    joined = lookup_join(members, materialize(mapping, "merged-components"), how="left")
    merged = joined.withColumn("component", F.coalesce("merged", "component")).drop(
        "merged"
    )
    return materialize(merged, "components")
