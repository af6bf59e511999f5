"""Fit a probabilistic suffix tree to a corpus, with one pass per context length.

The root is a unigram distribution with additive smoothing. Each frequent context lists successors
whose probability diverges from what shorter contexts predict, and becomes a state if they also
diverge jointly. Both tests use the Bayesian information criterion (BIC) parameter penalty as their
threshold (Csiszár and Talata, 2006). A state discounts the counts of its listed successors and
distributes the remaining mass over all other symbols by backing off to its longest suffix state.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.lm.contexts import build_key_filter, count_successors, count_symbols
from tillhouse.llm.lm.keys import KeyCodec
from tillhouse.llm.texts import text_bytes
from tillhouse.operators.frames import union_all
from tillhouse.operators.lookup import lookup_join
from tillhouse.runtime.scratch import (
    materialize,
    materialize_with_metrics,
    materialize_and_clean_up,
)

# Keeps the probability mass of unlisted symbols positive despite rounding errors.
_MIN_PROBABILITY_MASS = 1e-15


@dataclass(frozen=True)
class TreeSettings:
    """Hyperparameters for fitting a suffix tree.

    Attributes:
        max_depth: Maximum context length, in symbols.
        min_context_share: Minimum fraction of all tokens that must follow a context. Increase it
            for a smaller, coarser tree. By default, every context reaching `min_count` is tested.
        min_count: Minimum occurrences for a context to be tested or a successor to be listed.
        penalty: Multiplier for the divergence a state must exceed. 1 is the standard BIC.
        discount: Subtracted from each listed successor's count. Must be less than `min_count`.
        additive: Smoothing pseudocount for each symbol at the root, including the unknown symbol.
    """

    max_depth: int = 3
    min_context_share: float = 0.0
    min_count: int = 4
    penalty: float = 1.0
    discount: float = 0.75
    additive: float = 0.1


@dataclass(frozen=True)
class SuffixTree:
    """A fitted suffix tree, stored as log10 probability deltas between successive states.

    A text's log probability is `unknown` per token plus the weights of all its n-grams. An n-gram's
    weight is its delta as a listed successor plus, if it is a state, the backoff weight for the
    next token. Unigram backoff weights are stored under the bitwise complement of the key, so the
    root distribution can also be evaluated on its own.

    Attributes:
        depth: Maximum context length of a state, in symbols.
        entries: Rows of `key`, `count` and `weight`. The row count grows with the corpus.
        tokens: Number of training tokens.
        unknown: Log10 probability of an out-of-vocabulary word at the root.
    """

    depth: int
    entries: DataFrame
    tokens: int
    unknown: float


def fit_suffix_tree(
    documents: DataFrame, settings: TreeSettings = TreeSettings()
) -> SuffixTree:
    """Fit a suffix tree to all tokens in the corpus.

    Texts are split on ASCII whitespace, A-Z is lowercased, and an end-of-text token is appended;
    null or empty texts have only that token. Rows are not deduplicated, and only `text` is read.
    An empty corpus produces a tree that treats every word as unknown, with probability 1.
    """
    texts = documents.select(text_bytes())
    vocab_df, metrics = materialize_with_metrics(
        count_symbols(texts),
        "vocabulary",
        F.expr("sum(count) AS n"),
        F.expr("count(*) AS v"),
    )
    num_tokens = metrics["n"] or 0
    smoothed_total = num_tokens + settings.additive * (metrics["v"] + 1)
    entries_df = materialize_and_clean_up(
        texts.sparkSession,
        lambda: _build_tree_entries(
            texts, vocab_df, num_tokens, smoothed_total, settings
        ),
        "tree",
    )
    return SuffixTree(
        settings.max_depth,
        entries_df,
        num_tokens,
        math.log10(settings.additive / smoothed_total),
    )


def _build_tree_entries(
    texts: DataFrame,
    vocab_df: DataFrame,
    num_tokens: int,
    smoothed_total: float,
    settings: TreeSettings,
) -> DataFrame:
    """Compute root and state weights. `smoothed_total` is the sum of the smoothed root counts."""
    smoothed_count = F.col("count") + settings.additive
    entry_dfs = [
        vocab_df.select(
            "*", F.log10(smoothed_count / settings.additive).alias("weight")
        )
    ]
    level_df = vocab_df.withColumn("chance", smoothed_count / smoothed_total)

    min_context_count = max(
        settings.min_count, math.ceil(settings.min_context_share * num_tokens)
    )
    for context_length in range(1, settings.max_depth + 1):
        ngrams_df, metrics = materialize_with_metrics(
            level_df.filter(F.col("count") >= settings.min_count).select(
                "key", "count", "chance"
            ),
            "runs",
            F.expr("count(*) AS runs"),
            F.expr("sum(count) AS occurrences"),
        )
        if not metrics["runs"]:
            break
        frequent_ngrams = build_key_filter(ngrams_df, metrics["runs"])
        codec = KeyCodec.of(ngrams_df, metrics["runs"])
        counts_df = count_successors(
            texts,
            frequent_ngrams,
            codec,
            context_length,
            metrics["occurrences"],
            settings.min_count,
        )
        successors_df = _with_parent_probabilities(counts_df, ngrams_df).filter(
            F.col("total") >= min_context_count
        )
        level_df, states_df = _select_states(successors_df, num_tokens, settings)

        weight = F.expr("log10(chance / (backoff * shorter)) AS weight")
        entry_dfs.append(
            level_df.filter("listed AND backoff IS NOT NULL").select(
                "key", "count", weight
            )
        )
        key_sql = "~context AS key" if context_length == 1 else "context AS key"
        entry_dfs.append(
            states_df.selectExpr(key_sql, "total AS count", "log10(backoff) AS weight")
        )

    by_key = union_all(entry_dfs).groupBy("key")
    return by_key.agg(F.expr("max(count) AS count"), F.expr("sum(weight) AS weight"))


def _with_parent_probabilities(counts_df: DataFrame, ngrams_df: DataFrame) -> DataFrame:
    """Add each successor's parent probability as `shorter` and its context count as `total`."""
    parent_probs_df = ngrams_df.selectExpr("key AS parent_key", "chance AS shorter")
    totals_df = ngrams_df.selectExpr("key AS context", "count AS total")

    def join_lookups() -> DataFrame:
        return lookup_join(
            materialize(counts_df, "counts"), parent_probs_df, totals_df
        ).drop("parent_key")

    return materialize_and_clean_up(ngrams_df.sparkSession, join_lookups, "successors")


def _select_states(
    successors_df: DataFrame, num_tokens: int, settings: TreeSettings
) -> tuple[DataFrame, DataFrame]:
    """Return successors with their probability (`chance`) and states with their `backoff` factor.

    `shorter` is a successor's probability under the tree fitted so far. Divergence is the
    log-likelihood gain over a context's occurrences, from one `listed` successor or all of them.
    """
    bic_penalty = settings.penalty * math.log(num_tokens) / 2
    count, total, parent_prob = map(F.col, ("count", "total", "shorter"))
    discounted_prob = (count - settings.discount) / total
    gain = count * F.ln(discounted_prob / parent_prob)
    divergence = gain + (total - count) * (
        F.log1p(-discounted_prob) - F.log1p(-parent_prob)
    )
    successors_df = successors_df.withColumn("listed", divergence > bic_penalty)

    unlisted_count = F.max(total) - F.sum(count)
    remaining_mass = (unlisted_count + settings.discount * F.count("*")) / F.max(total)
    backoff = remaining_mass / F.greatest(
        1 - F.sum(parent_prob), F.lit(_MIN_PROBABILITY_MASS)
    )
    is_retained = F.sum(gain) + unlisted_count * F.ln(backoff) > bic_penalty * F.count(
        "*"
    )
    candidates = successors_df.filter("listed").groupBy("context")
    candidates = candidates.agg(
        F.max(total).alias("total"),
        backoff.alias("backoff"),
        is_retained.alias("retained"),
    )
    states_df = materialize(candidates.filter("retained").drop("retained"), "states")

    prob = F.when(F.isnull("backoff"), parent_prob).when(
        F.col("listed"), discounted_prob
    )
    joined_df = lookup_join(successors_df, states_df.drop("total"), how="left")
    return (
        joined_df.withColumn("chance", prob.otherwise(F.col("backoff") * parent_prob)),
        states_df,
    )
