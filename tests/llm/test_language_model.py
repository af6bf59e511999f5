"""Test language model scores against a dict-based suffix tree evaluated token by token."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict

import pytest

from tests.llm.corpora import (
    make_documents_df,
    is_held_out,
    ascii_lower,
    read_stored_rows,
    split_words,
)
from tillhouse.llm.lm.scoring import score_documents
from tillhouse.llm.lm.suffix_tree import TreeSettings, fit_suffix_tree
from tillhouse.llm.queries import language_model_scores

BOUNDARY_TOKEN = ""


def context_token_pairs(text: str | None, depth: int) -> list[tuple[tuple, str]]:
    tokens = (BOUNDARY_TOKEN, *split_words(ascii_lower(text)), BOUNDARY_TOKEN)
    return [(tokens[max(i - depth, 0) : i], tokens[i]) for i in range(1, len(tokens))]


class ReferenceSuffixTree:
    def __init__(self, texts: list[str | None], settings: TreeSettings) -> None:
        self.depth = settings.max_depth
        self.states = {}
        counts_by_context = defaultdict(Counter)
        for text, frequency in Counter(texts).items():
            for history, token in context_token_pairs(text, self.depth):
                for start in range(len(history) + 1):
                    counts_by_context[history[start:]][token] += frequency
        self.counts = counts_by_context.pop((), Counter())
        self.tokens = self.counts.total()
        for context in sorted(counts_by_context, key=len):
            token_counts, total = (
                counts_by_context[context],
                counts_by_context[context].total(),
            )
            probs = {
                t: (n - 0.75) / total
                for t, n in token_counts.items()
                if n >= settings.min_count
            }
            for token, prob in list(probs.items()):
                parent_prob = self.chance(context, token)
                other_count = total - token_counts[token]
                gain = token_counts[token] * math.log(prob / parent_prob)
                if (
                    gain + other_count * math.log((1 - prob) / (1 - parent_prob))
                    <= math.log(self.tokens) / 2
                ):
                    del probs[token]
            if probs and total >= settings.min_context_share * self.tokens:
                parent_probs = {
                    token: self.chance(context, token) for token in token_counts
                }
                backoff = (1 - sum(probs.values())) / (
                    1 - sum(map(parent_probs.get, probs))
                )
                self.states[context] = probs, backoff
                gain = sum(
                    token_counts[t]
                    * math.log(self.chance(context, t) / parent_probs[t])
                    for t in token_counts
                )
                if gain <= len(probs) * math.log(self.tokens) / 2:
                    del self.states[context]

    def chance(self, history: tuple, token: str) -> float:
        if not history:
            return (self.counts[token] + 0.1) / (
                self.tokens + 0.1 * (len(self.counts) + 1)
            )
        probs, backoff = self.states.get(history, ({}, 1))
        return (
            probs[token]
            if token in probs
            else backoff * self.chance(history[1:], token)
        )

    def scores(self, text: str | None) -> tuple:
        pairs = context_token_pairs(text, self.depth)
        return (
            len(pairs),
            sum(token in self.counts for _, token in pairs),
            sum(math.log10(self.chance((), token)) for _, token in pairs),
            sum(math.log10(self.chance(*pair)) for pair in pairs),
        )


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    def sort_key(row: tuple) -> str:
        return repr([value for value in row if not isinstance(value, float)])

    assert sorted(actual, key=sort_key) == [
        tuple(pytest.approx(v, rel=1e-9) if isinstance(v, float) else v for v in row)
        for row in sorted(expected, key=sort_key)
    ]


def test_unigram_scores_match_reference(spark, corpus):
    documents = read_stored_rows(corpus)
    training_texts = [text for doc_id, text in documents if not is_held_out(doc_id, 10)]
    reference = ReferenceSuffixTree(training_texts, TreeSettings(max_depth=0))
    expected = []
    for doc_id, text in documents:
        num_tokens, num_in_vocab, base_score, _ = reference.scores(text)
        expected.append(
            (
                doc_id,
                is_held_out(doc_id, 10),
                num_tokens,
                num_in_vocab,
                reference.tokens,
                base_score,
            )
        )
    rows = language_model_scores(spark, corpus).collect()
    assert_same_rows([row[:6] for row in rows], expected)
    assert all(-math.inf < row.score < 0 for row in rows)
    if len(rows) > 100:
        assert sum(row.score - row.base_score for row in rows if row.held_out) > 0


def test_scores_match_reference_regardless_of_broadcast_limit(spark, cluster_like):
    rng = random.Random(0)
    phrases = [
        *"abcdefg",
        "x p q one",
        "y p q two",
        "r s",
        "R t s u",
        *map(str, range(20)),
    ]
    texts = [" ".join(rng.choices(phrases, k=rng.randrange(40))) for _ in range(300)]
    settings = TreeSettings(min_context_share=0.002)
    reference = ReferenceSuffixTree(texts[20:], settings)
    assert (
        set(map(len, reference.states)) == {1, 2, 3} and ("a",) not in reference.states
    )
    for state in reference.states:
        assert sum(
            reference.chance(state, t) for t in [*reference.counts, "new"]
        ) == pytest.approx(1)

    tree = fit_suffix_tree(make_documents_df(spark, enumerate(texts[20:])), settings)
    documents = [*enumerate(texts), (None, "x p new q one"), (0, None), (0, None)]
    for broadcast_limit in (10**6, 20):
        rows = score_documents(
            make_documents_df(spark, documents), tree, broadcast_limit
        ).collect()
        assert_same_rows(
            list(map(tuple, rows)), [(i, *reference.scores(t)) for i, t in documents]
        )


def test_rare_contexts_at_min_count_become_states_in_large_corpus(spark):
    phrases = ["rare words", "x p q one", *["y p q two", "z q three"] * 50]
    texts = [*["a " * 1_000] * 4_200, *phrases * 4, *["too few"] * 3]
    reference = ReferenceSuffixTree(texts, TreeSettings(min_context_share=0))
    assert reference.tokens > 4_000_000 and ("too",) not in reference.states
    assert {("rare",), ("x", "p", "q")} <= set(reference.states)

    tree = fit_suffix_tree(make_documents_df(spark, enumerate(texts)))
    documents = list(
        enumerate([*dict.fromkeys(texts), "rare x p q two", "x p q", None])
    )
    for broadcast_limit in (10**6, 5):
        rows = score_documents(
            make_documents_df(spark, documents), tree, broadcast_limit
        ).collect()
        assert_same_rows(
            list(map(tuple, rows)), [(i, *reference.scores(t)) for i, t in documents]
        )


def test_saturated_filters_do_not_affect_scores(spark, monkeypatch):
    monkeypatch.setattr("tillhouse.llm.lm.contexts._MAX_FILTER_BYTES", 1)
    rng = random.Random(1)
    phrases = ["x p q one", "y p q two", *map(str, range(200))]
    texts = [" ".join(rng.choices(phrases, k=rng.randrange(20))) for _ in range(400)]
    reference = ReferenceSuffixTree(texts, TreeSettings())
    docs_df = make_documents_df(spark, enumerate(texts))
    rows = score_documents(docs_df, fit_suffix_tree(docs_df), 5).collect()
    assert_same_rows(
        list(map(tuple, rows)), [(i, *reference.scores(t)) for i, t in enumerate(texts)]
    )


def test_bigrams_of_repeated_words_shuffle_under_ten_bytes_per_token(
    spark, monkeypatch
):
    rng = random.Random(2)
    texts = [" ".join(map(str, rng.choices(range(500), k=200))) for _ in range(50)]
    docs_df = make_documents_df(spark, enumerate(texts))
    mapped_dfs = []
    map_in_arrow = type(docs_df).mapInArrow

    def map_in_arrow_spy(*args):
        mapped_dfs.append(map_in_arrow(*args))
        return mapped_dfs[-1]

    monkeypatch.setattr(type(docs_df), "mapInArrow", map_in_arrow_spy)
    tree = fit_suffix_tree(docs_df, TreeSettings(max_depth=1))
    assert mapped_dfs[-1].toArrow().nbytes < 10 * tree.tokens


def test_exceeding_key_compression_limit_does_not_affect_scores(spark, monkeypatch):
    monkeypatch.setattr("tillhouse.llm.lm.keys._MOST_SLOTS", 4)
    monkeypatch.setattr("tillhouse.llm.lm.contexts._OCCURRENCES_PER_TALLY", 20)
    rng = random.Random(3)
    phrases = ["x p q one", "y p q two", *map(str, range(20))]
    texts = ["a " * 256, *(" ".join(rng.choices(phrases, k=10)) for _ in range(100))]
    reference = ReferenceSuffixTree(texts, TreeSettings())
    docs_df = make_documents_df(spark, enumerate(texts))
    rows = score_documents(docs_df, fit_suffix_tree(docs_df)).collect()
    assert_same_rows(
        list(map(tuple, rows)), [(i, *reference.scores(t)) for i, t in enumerate(texts)]
    )
