"""Compute document log probabilities under a suffix tree of any size.

The most frequent tree entries are broadcast to the scoring tasks. Any that exceed the broadcast
limit are looked up with a join, which therefore has no hot keys. A Bloom filter drops most keys
that are absent from the tree before either lookup.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.arrays import (
    group_by_segment,
    offsets_to_segment_ids,
    make_struct_array,
)
from tillhouse.llm.lm.contexts import (
    build_key_filter,
    iter_ngram_keys,
    texts_to_symbols,
)
from tillhouse.llm.lm.keys import KeyFilter
from tillhouse.llm.lm.suffix_tree import SuffixTree
from tillhouse.llm.texts import apply_text_udf
from tillhouse.operators.lookup import lookup_join
from tillhouse.runtime.scratch import materialize

_SCORED_SCHEMA = (
    "n_tokens bigint, n_known bigint, base_score double, score double,"
    " pending array<struct<key: bigint, at_root: boolean>>"
)


def score_documents(
    documents: DataFrame, tree: SuffixTree, max_broadcast_entries: int = 3_000_000
) -> DataFrame:
    """Score each document, conditioning every token on its longest matching context in the tree.

    A null or empty text has only an end-of-text token, and long texts are never truncated. Returns
    one row per input row, even for null or duplicate IDs, so an empty corpus returns no rows. Extra
    columns are ignored. `max_broadcast_entries` limits memory use and does not affect the scores.

    Returns:
        `doc_id`, `n_tokens`, `n_known` (tokens seen in training), and the text's log10 probability
        under the root unigram model (`base_score`) and under the full tree (`score`).
    """
    cutoff, num_rare, num_entries = _find_broadcast_cutoff(
        tree.entries, max_broadcast_entries
    )
    rare_df = tree.entries.where(F.col("count") < cutoff).select("key", "weight")
    scorer = _Scorer(
        tree.depth,
        tree.unknown,
        _broadcast_weights(tree.entries.where(F.col("count") >= cutoff)),
        build_key_filter(tree.entries, num_entries),
        num_rare > 0,
    )
    scored_df = documents.select(
        "doc_id", apply_text_udf(scorer.score, _SCORED_SCHEMA).alias("scored")
    )
    scored_df = scored_df.select("doc_id", "scored.*")
    return (
        _with_rare_weights(scored_df, rare_df)
        if num_rare
        else scored_df.drop("pending")
    )


def _find_broadcast_cutoff(
    entries_df: DataFrame, max_entries: int
) -> tuple[int, int, int]:
    """Return a count cutoff that at most `max_entries` meet, the number below it, and the total."""
    dropped_bits_sql = "greatest(length(bin(count)) - 4, 0)"
    bucket = F.expr(
        f"shiftleft(shiftright(count, {dropped_bits_sql}), {dropped_bits_sql})"
    )
    cutoff = 2**63 - 1
    num_broadcast = 0
    histogram = dict(entries_df.groupBy(bucket).count().collect())
    for count in sorted(histogram, reverse=True):
        if num_broadcast + histogram[count] > max_entries:
            break
        cutoff = count
        num_broadcast = num_broadcast + histogram[count]
    return cutoff, sum(histogram.values()) - num_broadcast, sum(histogram.values())


def _broadcast_weights(entries_df: DataFrame) -> Broadcast:
    """Broadcast the key index and weights, appending a default weight of 0 for missing keys."""
    table = entries_df.select("key", "weight").toArrow()
    lookup = pd.Index(table["key"].to_numpy()), np.append(
        table["weight"].to_numpy(), 0.0
    )
    return entries_df.sparkSession.sparkContext.broadcast(lookup)


def _with_rare_weights(scored_df: DataFrame, rare_df: DataFrame) -> DataFrame:
    scored_df = materialize(
        scored_df.withColumn("row", F.monotonically_increasing_id()), "partly-scored"
    )
    adjustments_df = (
        lookup_join(scored_df.select("row", F.inline("pending")), rare_df)
        .groupBy("row")
        .agg(
            F.expr("count_if(at_root) AS more_known"),
            F.expr("sum(if(at_root, weight, 0)) AS more_base"),
            F.expr("sum(weight) AS more"),
        )
    )
    return scored_df.join(adjustments_df, "row", "left").selectExpr(
        "doc_id",
        "n_tokens",
        "n_known + nvl(more_known, 0) AS n_known",
        "base_score + nvl(more_base, 0) AS base_score",
        "score + nvl(more, 0) AS score",
    )


@dataclass(frozen=True)
class _Scorer:
    """Executor-side scorer holding a tree's broadcast weights and Bloom filter."""

    depth: int
    unknown: float
    frequent: Broadcast
    known: KeyFilter
    has_rare_entries: bool

    def score(self, texts: pa.Array) -> pa.StructArray:
        symbols, token_offsets = texts_to_symbols(texts)
        positions, keys = zip(*self._keys(symbols))
        at_root = np.arange(sum(map(len, keys))) < len(keys[0])
        text_ids = offsets_to_segment_ids(token_offsets)[np.concatenate(positions)]
        keys = np.concatenate(keys)
        frequent_keys, weights = self.frequent.value
        entry_indices = frequent_keys.get_indexer(keys)
        key_weights = weights[entry_indices]
        token_counts = np.diff(token_offsets)

        pending_indices = np.flatnonzero((entry_indices < 0) & self.has_rare_entries)
        pending_indices = pending_indices[
            np.argsort(text_ids[pending_indices], kind="stable")
        ]
        pending_lookups = make_struct_array(
            key=keys[pending_indices], at_root=at_root[pending_indices]
        )
        return make_struct_array(
            n_tokens=token_counts,
            n_known=np.bincount(
                text_ids[at_root & (entry_indices >= 0)], minlength=len(texts)
            ),
            base_score=np.bincount(text_ids, at_root * key_weights, len(texts))
            + token_counts * self.unknown,
            score=np.bincount(text_ids, key_weights, len(texts))
            + token_counts * self.unknown,
            pending=group_by_segment(
                pending_lookups, text_ids[pending_indices], len(texts)
            ),
        )

    def _keys(self, symbols: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield token positions and keys that pass the Bloom filter, starting with the root's."""
        ngrams = iter_ngram_keys(symbols)
        unigram_keys, _ = next(ngrams)
        for keys in (unigram_keys[1:], ~unigram_keys[:-1]):
            positions = np.flatnonzero(self.known.contains(keys))
            yield positions, keys[positions]
        for offset, (keys, within_text) in enumerate(islice(ngrams, self.depth)):
            starts = np.flatnonzero(within_text & self.known.contains(keys))
            yield starts + offset, keys[starts]
