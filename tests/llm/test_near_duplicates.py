"""Test near-duplicate grouping against a brute-force all-pairs comparison."""

from __future__ import annotations

import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.comparison import collect_row_counts
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    make_documents_df,
    ascii_lower,
    random_words,
    read_stored_rows,
    split_words,
)
from tillhouse.llm.dedup import tiles
from tillhouse.llm.dedup.groups import drop_near_duplicates, near_duplicate_groups
from tillhouse.llm.dedup.sketches import SimilarityConfig, merge_linked_labels
from tillhouse.llm.queries import near_duplicates
from tillhouse.runtime import scratch


def shingles(text: str | None) -> set[tuple]:
    words = tuple(split_words(ascii_lower(text)))
    return {
        words[start : start + 5] for start in range(max(len(words) - 4, bool(words)))
    }


def connected_components(shingle_sets: list[set]) -> list[int]:
    labels = list(range(len(shingle_sets)))
    for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2):
        if labels[i] != labels[j] and 3 * len(left) <= 4 * len(right) <= 6 * len(left):
            overlap = len(left & right)
            if overlap and 100 * overlap >= 75 * (len(left) + len(right) - overlap):
                low, high = sorted((labels[i], labels[j]))
                labels = [low if label == high else label for label in labels]
    return labels


def reference_duplicate_groups(documents: list[tuple]) -> Counter:
    shingle_sets = [shingles(text) for _, text in documents]
    rows = list(
        zip(
            (doc_id for doc_id, _ in documents),
            map(len, shingle_sets),
            connected_components(shingle_sets),
        )
    )
    rows_with_id = sorted((row for row in rows if row[0] is not None), reverse=True)
    min_id_by_label = {label: doc_id for doc_id, _, label in rows_with_id}
    return Counter(
        (i, size, min_id_by_label.get(label), i == min_id_by_label.get(label))
        for i, size, label in rows
    )


def replace_random_words(
    words: list[str], num_edits: int, rng: random.Random
) -> list[str]:
    edit_positions = set(rng.sample(range(len(words)), num_edits))
    return [
        f"x{rng.random()}" if i in edit_positions else word
        for i, word in enumerate(words)
    ]


@pytest.fixture
def shuffled(monkeypatch, capsys) -> Counter:
    """Count shuffles per column name in the query plans that write scratch tables."""
    shuffle_counts = Counter()
    original_store = scratch._stored_in

    def store_spy(directory, df):
        df.explain("formatted")
        for exchange_input in re.findall(
            r"\) Exchange\nInput .*", capsys.readouterr().out
        ):
            shuffle_counts.update(re.findall(r"(\w+)#", exchange_input))
        return original_store(directory, df)

    monkeypatch.setattr(scratch, "_stored_in", store_spy)
    return shuffle_counts


def test_groups_match_all_pairs_reference(spark, corpus):
    assert collect_row_counts(
        near_duplicates(spark, corpus)
    ) == reference_duplicate_groups(read_stored_rows(corpus))


def test_small_blocks_handle_dense_clusters_chains_and_boilerplate(spark):
    rng = random.Random(0)
    original = random_words(1, 90)
    boilerplate = random_words(2, 50)
    long_text = random_words(3, 400)
    texts = [replace_random_words(original, rng.randint(1, 4), rng) for _ in range(120)]
    texts += [
        boilerplate + random_words(100 + n, rng.randint(5, 30)) for n in range(80)
    ]
    texts += [long_text[start : start + 74] for start in range(0, 200, 10)]
    texts += [
        long_text[300:374],
        long_text[311:385],
        *[original[:7]] * 30,
        original[:8],
    ]
    rng.shuffle(texts)
    documents = list(enumerate(map(" ".join, texts)))
    groups_df = near_duplicate_groups(
        make_documents_df(spark, documents), block_nodes=8
    )
    assert collect_row_counts(groups_df) == reference_duplicate_groups(documents)


def test_large_group_with_outliers_resolves_in_one_round(
    spark, cluster_like, monkeypatch
):
    rng = random.Random(0)
    original = random_words(7, 120)
    texts = [replace_random_words(original, rng.randint(0, 6), rng) for _ in range(200)]
    documents = [*enumerate(map(" ".join, texts), 100), *EDGE_CASE_DOCUMENTS]
    monkeypatch.setattr(
        tiles, "_stray_tiles", lambda *_: pytest.fail("blocks were paired")
    )

    docs_df = make_documents_df(spark, documents)
    deduplicated_df = drop_near_duplicates(docs_df, block_nodes=16)
    expected = Counter(
        (doc_id,)
        for doc_id, _, _, is_kept in reference_duplicate_groups(documents)
        if is_kept
    )
    assert deduplicated_df.columns == docs_df.columns
    assert collect_row_counts(deduplicated_df.select("doc_id")) == expected


def test_shuffles_shingle_sets_once_and_groups_edge_cases_correctly(
    spark, cluster_like, shuffled
):
    original = random_words(8, 100)
    text = " ".join(original)
    near_duplicate = " ".join(replace_random_words(original, 1, random.Random(0)))
    documents = [
        *[(20, text)] * 3,
        *[(None, near_duplicate)] * 2,
        (20, None),
        *EDGE_CASE_DOCUMENTS,
    ]

    assert collect_row_counts(
        near_duplicate_groups(make_documents_df(spark, documents))
    ) == reference_duplicate_groups(documents)
    assert shuffled["shingles"] == 1


def test_near_duplicates_share_one_posting_list_regardless_of_overlap(
    spark, monkeypatch
):
    originals = [random_words(seed, 100) for seed in range(20, 25)]
    texts = [*originals, *(words[1:] for words in originals)]
    documents = [*enumerate(map(" ".join, texts), 100), *EDGE_CASE_DOCUMENTS]
    posting_counts = []
    original_families = tiles._families

    def families_spy(postings_df, sizes):
        posting_counts.append(postings_df.count())
        return original_families(postings_df, sizes)

    monkeypatch.setattr(tiles, "_families", families_spy)
    assert collect_row_counts(
        near_duplicate_groups(make_documents_df(spark, documents))
    ) == reference_duplicate_groups(documents)
    assert posting_counts == [len(texts)]


@pytest.mark.parametrize(
    ("sides", "expected"),
    [
        ([0, 0, 0, 0, 0], [0, 0, 2, 2, 2]),
        ([0, 0, 0, 0, 1], [0, 1, 2, 2, 2]),
        ([1, 0, 1, 1, 1], [0, 0, 2, 3, 4]),
        ([0, 0, 1, 1, 1], [0, 1, 2, 3, 4]),
    ],
)
def test_paired_blocks_only_compare_across_blocks(sides, expected):
    shingle_sets = pa.array([[1, 2, 3]] * 2 + [[4, 5, 6]] * 3)
    assert (
        merge_linked_labels(
            shingle_sets, np.arange(5), SimilarityConfig(), np.array(sides)
        ).tolist()
        == expected
    )


def test_sketches_have_no_false_negatives_at_exact_threshold():
    rng, shingle_sets = np.random.default_rng(0), []
    for num_extra in [100, 101] * 100:
        hashes = rng.integers(-(2**63), 2**63, 700 + num_extra)
        shingle_sets += [np.sort(hashes[:700]), np.sort(hashes[100:])]
    labels = merge_linked_labels(
        pa.array(shingle_sets), np.arange(400), SimilarityConfig()
    )
    assert labels.tolist() == [label - (label % 4 == 1) for label in range(400)]


def test_rejects_threshold_too_low_for_sketch():
    with pytest.raises(ValueError, match="no sketch"):
        SimilarityConfig(percent=10)
