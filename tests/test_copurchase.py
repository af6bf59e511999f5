"""Tests for frequent pairs, neighbour counts and PageRank against brute force, across basket size thresholds."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from tests.comparison import collect_row_counts, fetch_sql_rows
from tests.sessions import CLUSTER_LIKE_CONF, with_settings
from tests.tables import make_df
from tillhouse.operators import baskets as basket_operators
from tillhouse.operators import link_tiles
from tillhouse.operators.baskets import Baskets, frequent_pairs, count_neighbours
from tillhouse.reports.copurchase import product_copurchase_rank, rank_by_centrality


def sample_baskets() -> list[list[int]]:
    rng = random.Random(0)
    sizes = [1, 2, 2, 3, 3, 4] * 8 + [9, 12, 15, 20, 30, 45, 60]
    random_baskets = [[0, *rng.choices(range(40), k=size)] for size in sizes]
    return [
        *random_baskets,
        [50, 51],
        [60] * 9,
        [61],
        list(range(70, 90)),
        list(range(80, 95)),
    ]


def expected_pair_counts() -> Counter:
    return Counter(
        pair
        for basket in sample_baskets()
        for pair in combinations(sorted(set(basket)), 2)
    )


def build_baskets(spark, max_small: int) -> Baskets:
    rows = (
        (basket_id, item)
        for basket_id, basket in enumerate(sample_baskets())
        for item in basket
    )
    sales_df = make_df(spark, rows, visit="int", product="bigint")
    return Baskets.of(sales_df, ["visit"], "product", max_small)


@pytest.fixture(autouse=True)
def small_tiles(monkeypatch):
    monkeypatch.setattr(basket_operators, "TILE_SIZE", 4)


@pytest.mark.parametrize(
    ("max_small", "min_baskets"), [(100, 3), (5, 3), (5, 1), (0, 4)]
)
def test_frequent_pairs(spark, max_small, min_baskets):
    baskets = build_baskets(spark, max_small)
    assert baskets.count == len(sample_baskets())
    assert collect_row_counts(
        frequent_pairs(baskets.small_links(), baskets.large, min_baskets)
    ) == Counter(
        (*pair, weight)
        for pair, weight in expected_pair_counts().items()
        if weight >= min_baskets
    )


def test_items_with_identical_large_baskets_are_grouped_before_pairing(
    spark, cluster_like, monkeypatch
):
    input_row_counts = []
    original_pairs_within = basket_operators._pairs_within

    def spy_pairs_within(members_df):
        input_row_counts.append(members_df.count())
        return original_pairs_within(members_df)

    monkeypatch.setattr(basket_operators, "_pairs_within", spy_pairs_within)
    patterns = [*combinations(range(5), 3), (0, 1, 2, 3), (3, 4)]
    baskets_by_item = {
        item: {*patterns[item % len(patterns)], 100 + item // 2} for item in range(120)
    }
    rows = (
        (basket_id, item)
        for item in baskets_by_item
        for basket_id in baskets_by_item[item]
    )
    baskets = Baskets.of(
        make_df(spark, rows, visit="int", item="bigint"), ["visit"], "item", 5
    )
    pair_counts = {
        (a, b): len(baskets_by_item[a] & baskets_by_item[b])
        for a, b in combinations(baskets_by_item, 2)
    }

    assert collect_row_counts(
        frequent_pairs(baskets.small_links(), baskets.large, 3)
    ) == Counter((*pair, weight) for pair, weight in pair_counts.items() if weight >= 3)
    assert input_row_counts == [sum(len(pattern) - 2 for pattern in patterns)]


def test_neighbours_are_counted_once_across_small_and_large_baskets(
    spark, cluster_like
):
    baskets = build_baskets(spark, max_small=5)
    counts_df = count_neighbours(baskets.small_links(), baskets.large)
    assert dict(counts_df.collect()) == Counter(
        item for pair in expected_pair_counts() for item in pair
    )


@pytest.mark.parametrize(
    ("max_small", "settings"), [(100, {}), (5, {}), (5, CLUSTER_LIKE_CONF)]
)
def test_scores_solve_the_pagerank_equations(spark, max_small, settings):
    items = sorted({item for pair in expected_pair_counts() for item in pair})
    weights = np.zeros((len(items), len(items)))
    for (a, b), weight in expected_pair_counts().items():
        weights[items.index(a), items.index(b)] = weights[
            items.index(b), items.index(a)
        ] = weight
    coefficients = np.eye(len(items)) - 0.85 * weights / weights.sum(axis=0)
    expected_scores = np.linalg.solve(
        coefficients, np.full(len(items), 0.15 / len(items))
    )

    with with_settings(spark, settings):
        ranked_rows = sorted(
            rank_by_centrality(build_baskets(spark, max_small)).collect()
        )

    assert [row.product_id for row in ranked_rows] == items
    assert [row.neighbours for row in ranked_rows] == np.count_nonzero(
        weights, axis=0
    ).tolist()
    assert [row.score for row in ranked_rows] == pytest.approx(
        expected_scores, rel=1e-6
    )


def test_tiled_flows_return_one_row_per_node(spark, cluster_like, monkeypatch):
    monkeypatch.setattr(link_tiles, "EDGES_PER_TILE", 200)
    undirected_edges = [
        (a - 5 << 40, b - 5 << 40, weight)
        for (a, b), weight in expected_pair_counts().items()
    ]
    edges = [*undirected_edges, *((b, a, weight) for a, b, weight in undirected_edges)]
    messages = {node: node % 7 for node, _, _ in edges}
    expected = Counter()
    for node, target, weight in edges:
        expected[target] += messages[node] * weight

    edges_df = make_df(spark, edges, node="bigint", target="bigint", weight="bigint")
    with link_tiles.tiled_flows(edges_df) as propagate:
        flows_df = propagate(
            make_df(spark, messages.items(), node="bigint", sent="int")
        )
        assert collect_row_counts(flows_df) == Counter(expected.items())


def test_large_baskets_are_not_materialized_as_pairs(spark):
    sales_df = spark.range(400_000).selectExpr(
        "id % 2 AS visit", "id DIV 2 + visit * 100000 AS item"
    )
    baskets = Baskets.of(sales_df, ["visit"], "item")
    edges_df = baskets.small_links()

    assert frequent_pairs(edges_df, baskets.large, 3).isEmpty()
    histogram_df = (
        count_neighbours(edges_df, baskets.large).groupBy("neighbours").count()
    )
    assert dict(histogram_df.collect()) == {199_999: 200_000, 299_999: 100_000}


def test_product_ranking_matches_copurchase_graph_of_stored_sales(spark, sample_dir):
    edges = fetch_sql_rows(
        """WITH bought AS (SELECT DISTINCT customer_id, store_id, sale_date, product_id
            FROM wh_sales_fact WHERE sale_quantity > 0)
        SELECT a.product_id, b.product_id, count(*) / sum(count(*)) OVER (PARTITION BY a.product_id)
        FROM bought a JOIN bought b USING (customer_id, store_id, sale_date)
        WHERE a.product_id <> b.product_id GROUP BY 1, 2""",
        sample_dir,
    )
    ranked_rows = product_copurchase_rank(spark, sample_dir).collect()
    scores = {row.product_id: row.score for row in ranked_rows}
    expected = dict.fromkeys(scores, 0.15 / len(scores))
    for src, dst, transition_prob in edges:
        expected[dst] += 0.85 * transition_prob * scores[src]
    assert scores == pytest.approx(expected, rel=1e-6)
    assert {row.product_id: row.neighbours for row in ranked_rows} == Counter(
        src for src, _, _ in edges
    )


def test_empty_sales_return_empty_ranking(spark, empty_dir):
    assert product_copurchase_rank(spark, empty_dir).collect() == []
