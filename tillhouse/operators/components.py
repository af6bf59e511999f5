"""Connected components by randomised contraction.

Each iteration maps every node to the lowest-ranked node among itself and its neighbours, then
contracts the edges accordingly. With random ranks, the graph shrinks by a constant factor per
iteration regardless of topology (Bögeholz, Brand and Todor, "In-database connected component
analysis", 2020). A path graph therefore takes O(log n) iterations, and the total cost is a small
multiple of the first iteration's.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.lookup import lookup_join
from tillhouse.runtime.scratch import materialize, materialize_with_count


def edges_by_shared_key(nodes: DataFrame) -> DataFrame:
    """Connect nodes that share a `key` to their minimum `id`, forming a star instead of a clique."""
    id_ranges = nodes.groupBy("key").agg(
        F.min("id").alias("b"), F.max("id").alias("last")
    )
    shared_keys = materialize(id_ranges.filter("b < last").drop("last"), "shared-keys")
    return lookup_join(nodes, shared_keys).selectExpr("id AS a", "b")


def with_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add `component` (the minimum `id` in the node's component) and `component_size`.

    `edges` has columns `a` and `b`. Edge direction, duplicates and self-loops are ignored.
    """
    roots = _find_roots(edges)
    components = roots.groupBy("root").agg(
        F.min("id").alias("component"), F.count("*").alias("component_size")
    )
    return (
        nodes.join(lookup_join(roots, components).drop("root"), "id", "left")
        .withColumn("component", F.coalesce("component", "id"))
        .fillna({"component_size": 1})
    )


def _find_roots(edges: DataFrame) -> DataFrame:
    """Map each non-isolated `id` to a `root` that uniquely identifies its component."""
    mappings = []
    edges, edge_count = materialize_with_count(edges.filter("a <> b"), "edges")
    while edge_count or not mappings:
        # Rank by ID first to contract the star graphs from `edges_by_shared_key` in one iteration.
        rank = (
            F.xxhash64("neighbour", F.lit(len(mappings)))
            if mappings
            else F.col("neighbour")
        )
        mappings.append(_select_best_neighbours(edges, rank))
        edges, edge_count = materialize_with_count(
            _contract_edges(edges, mappings[-1]), "edges"
        )

    roots = mappings.pop()
    for mapping in reversed(mappings):
        root_lookup = roots.selectExpr("id AS root", "root AS final_root")
        resolved = lookup_join(mapping, root_lookup, how="left")
        roots = materialize(
            resolved.selectExpr("id", "nvl(final_root, root) AS root"), "roots"
        )
    return roots


def _select_best_neighbours(edges: DataFrame, rank: Column) -> DataFrame:
    candidates = edges.selectExpr("stack(4, a, a, a, b, b, a, b, b) AS (id, neighbour)")
    mapping = candidates.groupBy("id").agg(F.min_by("neighbour", rank).alias("root"))
    return materialize(mapping, "moves")


def _contract_edges(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    mapped_edges = lookup_join(
        edges,
        *(mapping.selectExpr(f"id AS {side}", f"root AS to_{side}") for side in "ab"),
    )
    contracted = mapped_edges.selectExpr(
        "least(to_a, to_b) AS a", "greatest(to_a, to_b) AS b"
    )
    return contracted.filter("a <> b").distinct()
