"""Tests for quality metrics against a reference implementation, filter policies and rule ablations."""

from __future__ import annotations

import re
from collections import Counter

from tests.comparison import collect_row_counts
from tests.llm.corpora import read_stored_rows, split_words
from tillhouse.llm import quality_rules
from tillhouse.llm.corpus import read_table
from tillhouse.llm.queries import rule_verdicts


def reference_quality_metrics(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    n_repeated = len(
        {
            i + offset
            for i, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall(r"[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        n_repeated,
        len(words) < 50 or 100 * n_repeated > 50 * len(words),
    )


def test_metrics_match_reference_and_filter_matches_verdicts(spark, corpus):
    rows = rule_verdicts(spark, corpus).collect()
    expected = Counter(
        (doc_id, *reference_quality_metrics(text))
        for doc_id, text in read_stored_rows(corpus)
    )
    assert Counter(row[:7] for row in rows) == expected
    assert not any(row.kept and row.base_failed for row in rows)

    documents_df = read_table(spark, corpus, "documents")
    filtered_df = quality_rules.filter_by_policy(documents_df)
    assert filtered_df.columns == documents_df.columns
    assert collect_row_counts(filtered_df.select("doc_id")) == Counter(
        (row.doc_id,) for row in rows if row.kept
    )


def test_standard_policy_agrees_with_quality_labels(spark, large_dir):
    labels = dict(read_stored_rows(large_dir, "labels", "doc_id", "quality"))
    rows = rule_verdicts(spark, large_dir).filter("n_words >= 50").collect()
    confusion_matrix = Counter((labels.get(row.doc_id), row.kept) for row in rows)
    assert confusion_matrix[1, False] <= 0.002 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] <= 0.01 * confusion_matrix[0, False]


def test_ablations_match_toggling_each_rule(spark, sample_dir, tmp_path):
    documents_df = read_table(spark, sample_dir, "documents")
    metrics_df = quality_rules.build_quality_metrics(
        documents_df, str(tmp_path / "ledger")
    )
    rows = metrics_df.collect()
    mask = quality_rules.STANDARD_POLICY.mask
    expected = Counter()
    for rule, bit in quality_rules.RULE_BITS.items():
        affected_word_counts = [
            row.n_words
            for row in rows
            if bool(row.failures & mask) != bool(row.failures & (mask ^ bit))
        ]
        failure_count = sum(bool(row.failures & bit) for row in rows)
        expected[
            rule,
            bool(mask & bit),
            failure_count,
            len(affected_word_counts),
            sum(affected_word_counts),
        ] += 1
    assert collect_row_counts(quality_rules.rule_ablations(metrics_df)) == expected

    policies = (
        quality_rules.STRICT_POLICY,
        quality_rules.STANDARD_POLICY,
        quality_rules.MINIMAL_POLICY,
    )
    kept_counts = [
        quality_rules.apply_policy(metrics_df, policy).filter("kept").count()
        for policy in policies
    ]
    assert kept_counts[0] <= kept_counts[1] < kept_counts[2]
