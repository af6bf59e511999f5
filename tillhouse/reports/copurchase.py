"""Market basket analysis. A basket is one customer's purchases in one store on one day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators.baskets import (
    MAX_SMALL_BASKET,
    Baskets,
    build_pair_lookups,
    frequent_pairs,
    count_neighbours,
)
from tillhouse.operators.lookup import lookup_join
from tillhouse.operators.pagerank import pagerank
from tillhouse.runtime.scratch import materialize
from tillhouse.runtime.session import run_concurrently
from tillhouse.schema.warehouse import SALES_FACT
from tillhouse.sources.lake import Lake

VISIT_KEY = ("customer_id", "store_id", "sale_date")
MIN_SHARED_BASKETS = 3


def build_baskets(sales: DataFrame, max_small: int = MAX_SMALL_BASKET) -> Baskets:
    """Group purchased products into one basket per visit, excluding returns."""
    return Baskets.of(
        sales.filter("sale_quantity > 0"), VISIT_KEY, "product_id", max_small
    )


def pairs_with_lift(
    baskets: Baskets, min_baskets: int = MIN_SHARED_BASKETS
) -> DataFrame:
    """Return frequent product pairs with their lift (observed over expected co-occurrence)."""
    pairs_query = frequent_pairs(baskets.small_links(), baskets.large, min_baskets)
    pairs, item_counts = run_concurrently(
        pairs_query.sparkSession,
        [
            lambda: materialize(pairs_query, "pairs"),
            lambda: materialize(baskets.item_counts(), "item-counts"),
        ],
    )
    return lookup_join(pairs, *build_pair_lookups(item_counts, "count")).selectExpr(
        "a AS product_a",
        "b AS product_b",
        "weight AS pair_baskets",
        "count_a AS baskets_a",
        "count_b AS baskets_b",
        f"double(weight) * {baskets.count} / (double(count_a) * count_b) AS lift",
    )


def rank_by_centrality(baskets: Baskets) -> DataFrame:
    """Return each product's PageRank in the co-purchase graph, weighted by shared baskets."""
    edges = materialize(baskets.small_links(), "links")
    cliques = None if baskets.large is None else baskets.large.toDF("clique", "node")
    # PageRank iterations run sequentially, so count neighbours concurrently to use the idle cores.
    scores, neighbour_counts = run_concurrently(
        edges.sparkSession,
        [
            lambda: pagerank(edges, cliques).toDF("product_id", "score"),
            lambda: materialize(count_neighbours(edges, baskets.large), "neighbours"),
        ],
    )
    return neighbour_counts.toDF("product_id", "neighbours").join(scores, "product_id")


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find product pairs that co-occur in at least three baskets, with their lift.

    Best-sellers co-occur often with every product. Lift corrects for this popularity bias: it is 1
    for products that are purchased independently.
    """
    return pairs_with_lift(build_baskets(Lake(spark, data_dir).read(SALES_FACT)))


def product_copurchase_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score products by centrality in the co-purchase graph to identify anchor products."""
    return rank_by_centrality(build_baskets(Lake(spark, data_dir).read(SALES_FACT)))
