"""Test the pairwise ranker on held-out labels, known strengths and edge-case rows."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest

from tests.llm.corpora import is_held_out, read_stored_rows, write_corpus
from tillhouse.llm import quality_ranker
from tillhouse.llm.logistic import sigmoid
from tillhouse.llm.queries import quality_scores


@pytest.fixture(scope="module")
def sample_scores(spark, sample_dir) -> dict:
    return {row.doc_id: row for row in quality_scores(spark, sample_dir).collect()}


def test_predicts_held_out_labels_accurately(sample_scores, sample_dir):
    labels = read_stored_rows(sample_dir, "labels", "doc_id", "quality")
    labels = [(doc_id, label) for doc_id, label in labels if is_held_out(doc_id, 5)]
    assert (
        np.mean([sample_scores[doc_id].predicted == label for doc_id, label in labels])
        >= 0.97
    )


def test_held_out_labels_do_not_leak_into_scores(
    spark, sample_scores, sample_dir, tmp_path
):
    labels = read_stored_rows(sample_dir, "labels", "doc_id", "quality")
    flipped_labels = [
        (doc_id, label ^ is_held_out(doc_id, 5)) for doc_id, label in labels
    ]
    scores = quality_scores(
        spark, write_corpus(tmp_path, read_stored_rows(sample_dir), flipped_labels)
    ).collect()
    assert {row.doc_id: row for row in scores} == sample_scores


@pytest.mark.parametrize("tables", ["odd_corpus", "empty_corpus"])
def test_scores_all_edge_case_rows(spark, request, tables):
    corpus_dir = request.getfixturevalue(tables)
    rows = quality_scores(spark, corpus_dir).collect()
    expected = Counter(
        (doc_id, is_held_out(doc_id, 5)) for doc_id, _ in read_stored_rows(corpus_dir)
    )
    assert Counter(row[:2] for row in rows) == expected
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in rows
    )


def test_weights_are_recovered_from_noisy_preferences(spark):
    rng = np.random.default_rng(0)
    features = rng.normal(size=(400, quality_ranker.FEATURE_COUNT))
    weights = rng.normal(scale=0.3, size=quality_ranker.FEATURE_COUNT)
    pairs = rng.integers(400, size=(20_000, 2))
    logits = (features[pairs[:, 0]] - features[pairs[:, 1]]) @ weights
    swap_mask = rng.random(len(pairs)) > sigmoid(logits)
    pairs[swap_mask] = pairs[swap_mask, ::-1]
    fitted_weights = quality_ranker.fit_ranker(
        spark.createDataFrame(
            enumerate(features.tolist()), "doc_id bigint, features array<float>"
        ),
        spark.createDataFrame(pairs.tolist(), "winner bigint, loser bigint"),
    )
    assert fitted_weights == pytest.approx(weights, abs=0.07)


def test_quantiles_are_exact_and_keep_ties_together(spark):
    ranked_df = spark.range(10).selectExpr("double(least(id, 6)) AS strength")
    cut_points = quality_ranker.strength_quantiles(
        ranked_df, np.array([0, 0.3, 0.8, 1])
    )
    assert cut_points.tolist() == [-1, 2.5, 5.5, 7]
