"""Tests that fuzzy matching and connected components agree with brute-force results."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations, pairwise

import pytest

from tests.comparison import collect_row_counts
from tests.tables import make_df
from tillhouse.operators.components import edges_by_shared_key, with_components
from tillhouse.operators.edit_distance import two_edit_patterns

ALPHABET = "aab\N{DOG}"


def edit_distance(left: str, right: str) -> int:
    row = list(range(len(right) + 1))
    for left_char in left:
        prev_row, row = row, [row[0] + 1]
        for index, right_char in enumerate(right):
            row.append(
                min(
                    row[-1] + 1,
                    prev_row[index + 1] + 1,
                    prev_row[index] + (left_char != right_char),
                )
            )
    return row[-1]


def mutate_text(rng: random.Random, text: str) -> str:
    for _ in range(rng.randint(1, 3)):
        index = rng.randint(0, len(text))
        text = (
            text[:index]
            + rng.choice(["", *ALPHABET])
            + text[index + rng.randint(0, 1) :]
        )
    return text


@pytest.mark.parametrize(("blocks", "block_size"), [(1500, 2), (100, 6), (2, 200)])
def test_strings_share_pattern_iff_within_two_edits(spark, blocks, block_size):
    rng = random.Random(blocks)
    rows, expected_pairs = [], set()
    for block in range(blocks):
        # Generate synthetic misspellings of a random string.
        original = "".join(rng.choices(ALPHABET, k=rng.randint(1, 12)))
        variants = sorted(
            {original, *(mutate_text(rng, original) for _ in range(block_size - 1))}
        )
        indexed_variants = list(enumerate(variants, start=len(rows)))
        rows += [(row_id, block, text) for row_id, text in indexed_variants]
        for (left_id, left), (right_id, right) in combinations(indexed_variants, 2):
            if edit_distance(left, right) <= 2:
                expected_pairs.add((left_id, right_id))

    patterns_df = two_edit_patterns(
        make_df(spark, rows, id="bigint", block="int", text="string")
    )

    pairs_df = (
        patterns_df.toDF("a", "key")
        .join(patterns_df.toDF("b", "key"), "key")
        .filter("a < b")
    )
    assert set(collect_row_counts(pairs_df.select("a", "b"))) == expected_pairs


def test_connected_components_for_chain_star_and_isolated_nodes(spark):
    ids = random.Random(0).sample(range(-500, 500), 400)
    chain = ids[:250]
    star = ids[250:390]
    isolated = ids[390:]
    edges = [
        *pairwise(chain),
        *((star[0], leaf) for leaf in star * 2),
        (isolated[0], isolated[0]),
    ]

    labelled_df = with_components(
        make_df(spark, zip(ids), id="bigint"),
        make_df(spark, edges, a="bigint", b="bigint"),
    )

    components = [chain, star, *zip(isolated)]
    assert collect_row_counts(labelled_df) == Counter(
        (node, min(nodes), len(nodes)) for nodes in components for node in nodes
    )


def test_shared_key_creates_one_edge_per_node(spark):
    node_keys = [*((node, "shared") for node in range(100)), (100, "own")]
    edges_df = edges_by_shared_key(make_df(spark, node_keys, id="bigint", key="string"))
    assert collect_row_counts(edges_df) == Counter((node, 0) for node in range(100))
