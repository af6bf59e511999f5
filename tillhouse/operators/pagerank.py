"""Weighted PageRank on an undirected graph that may contain very large cliques.

The scores solve a linear system: each node's score minus `damping` times its inflow equals the
same constant. On an undirected graph that system is symmetric once every node is scaled by the
inverse of its weighted degree, so the conjugate gradient method applies (Hestenes and Stiefel,
1952). It needs far fewer passes over the edges than power iteration.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from tillhouse.operators.link_tiles import tiled_flows
from tillhouse.operators.lookup import find_hot_keys, repeated_lookup, salted_join
from tillhouse.runtime.scratch import (
    drop_older_scratch_tables,
    materialize_with_metrics,
    materialize_and_clean_up,
)
from tillhouse.runtime.session import fits_broadcast

MAX_STEPS = 200

Step = Callable[[DataFrame], DataFrame]


def pagerank(
    edges: DataFrame,
    cliques: DataFrame | None = None,
    damping: float = 0.85,
    tolerance: float = 1e-7,
) -> DataFrame:
    """Return the PageRank `score` of each `node` with at least one edge. The scores sum to 1.

    Args:
        edges: Columns `a`, `b` and `weight`, each edge in one direction only. Read several times.
        cliques: Columns `clique` and `node`, read in every iteration. Each clique adds an edge of
            weight 1 between every pair of its nodes. These edges are never materialized.
        damping: The probability that the random walk follows an edge.
        tolerance: An upper bound on the relative error of each score.
    """
    graph = _Graph(edges, cliques)
    nodes, metrics = materialize_with_metrics(
        graph.strengths(),
        "nodes",
        F.count("*").alias("nodes"),
        F.avg("strength").alias("mean_strength"),
    )
    if not metrics["nodes"]:
        return nodes.select("node", F.lit(0.0).alias("score"))

    state = _initialize_state(nodes, metrics["mean_strength"], damping)
    with graph.prepared_for(nodes) as inflows:
        solve = partial(_solve, state, inflows, damping, tolerance)
        scores = materialize_and_clean_up(edges.sparkSession, solve, "pagerank")
    return scores.withColumn("score", F.col("score") / metrics["nodes"])


def _solve(
    state: DataFrame, inflows: Step, damping: float, tolerance: float
) -> DataFrame:
    metric_exprs = (
        F.max(F.abs("residual") / (1 - damping)).alias("error"),
        _weighted_dot_product("residual", "residual").alias("residual"),
        _weighted_dot_product("direction", "effect").alias("curvature"),
        _weighted_dot_product("effect", "effect").alias("effect"),
    )
    for _ in range(MAX_STEPS):
        state_with_product = _with_matrix_product(state, inflows, damping)
        state, metrics = materialize_with_metrics(
            state_with_product, "scores", *metric_exprs
        )
        drop_older_scratch_tables()
        if metrics["error"] <= tolerance:
            return state.select("node", "score")
        state = _conjugate_gradient_step(state, metrics)
    raise RuntimeError(f"PageRank did not converge in {MAX_STEPS} steps")


class _Graph:
    """A graph of edges and cliques, with skew handling for high-degree nodes and large cliques."""

    def __init__(self, edges: DataFrame, cliques: DataFrame | None) -> None:
        self._edges = edges.selectExpr(
            "stack(2, a, b, b, a) AS (node, target)", "weight"
        )
        self._cliques = cliques
        if cliques is not None:
            self._clique_hubs = find_hot_keys(cliques, ["node"])
            self._giants = find_hot_keys(cliques, ["clique"])

    def strengths(self) -> DataFrame:
        """Return each node's strength (weighted degree)."""
        weights = self._edges.selectExpr("node", "weight AS flow")
        if self._cliques is not None:
            unit_contributions = self._cliques.withColumn("sent", F.lit(1))
            weights = weights.unionByName(self._from_other_members(unit_contributions))
        return (
            weights.groupBy("node")
            .agg(F.sum("flow").alias("strength"))
            .filter("strength > 0")
        )

    @contextmanager
    def prepared_for(self, nodes: DataFrame) -> Iterator[Step]:
        """Yield a function mapping contributions per unit of edge weight (`sent`) to `inflow`.

        Edges with integer node ids are packed into tiles if they are too large to broadcast.
        Otherwise they are joined as rows in each iteration.
        """
        has_integer_ids = isinstance(self._edges.schema["node"].dataType, IntegralType)
        if has_integer_ids and not fits_broadcast(self._edges):
            with tiled_flows(self._edges.dropna()) as compute_edge_flows:
                yield partial(self._inflows, compute_edge_flows)
        else:
            with repeated_lookup(self._edges, ["node"], like=nodes) as join_edges:
                flow_exprs = "target AS node", "sent * weight AS flow"
                yield partial(
                    self._inflows, lambda df: join_edges(df).selectExpr(*flow_exprs)
                )

    def _inflows(self, compute_edge_flows: Step, contributions: DataFrame) -> DataFrame:
        flows = compute_edge_flows(contributions)
        if self._cliques is not None:
            members = salted_join(
                self._cliques, contributions, ["node"], self._clique_hubs
            )
            flows = flows.unionByName(self._from_other_members(members))
        return flows.groupBy("node").agg(F.sum("flow").alias("inflow"))

    def _from_other_members(self, members: DataFrame) -> DataFrame:
        """Return, for each clique member, the sum of `sent` over the clique's other members."""
        clique_totals = members.groupBy("clique").agg(F.sum("sent").alias("pool"))
        joined = salted_join(members, clique_totals, ["clique"], self._giants)
        return joined.selectExpr("node", "pool - sent AS flow")


def _initialize_state(
    nodes: DataFrame, mean_strength: float, damping: float
) -> DataFrame:
    """Initialize scores to the stationary distribution of an undamped walk, scaled to mean 1.

    Each initial score equals the node's inflow.
    """
    score = F.col("strength") / mean_strength
    residual = (1 - damping) * (1 - score)
    return nodes.withColumns(
        {"score": score, "residual": residual, "direction": residual}
    )


def _weighted_dot_product(left_col: str, right_col: str) -> Column:
    return F.sum(F.col(left_col) * F.col(right_col) / F.col("strength"))


def _with_matrix_product(state: DataFrame, inflows: Step, damping: float) -> DataFrame:
    """Add `effect`, the product of the system matrix and the search `direction`."""
    inflow_df = inflows(state.selectExpr("node", "direction / strength AS sent"))
    matrix_product = F.col("direction") - damping * F.col("inflow")
    return (
        state.join(inflow_df, "node")
        .withColumn("effect", matrix_product)
        .drop("inflow")
    )


def _conjugate_gradient_step(state: DataFrame, metrics: dict[str, float]) -> DataFrame:
    """Take the optimal step along `direction` and compute the next conjugate search direction."""
    step_size = metrics["residual"] / metrics["curvature"]
    beta = max(step_size**2 * metrics["effect"] / metrics["residual"] - 1, 0.0)
    residual = F.col("residual") - step_size * F.col("effect")
    return state.withColumns(
        {
            "score": F.col("score") + step_size * F.col("direction"),
            "residual": residual,
            "direction": residual + beta * F.col("direction"),
        }
    )
