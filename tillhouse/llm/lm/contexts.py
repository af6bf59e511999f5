"""Tokenize texts, hash their n-grams and count the successors of each context.

An n-gram's key is the hash of two other keys: `context`, for the n-gram without its last symbol,
and `parent_key`, for the n-gram without its first. Tasks can compute any key without a lookup.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.arrays import hash_combine, mix64
from tillhouse.llm.lm.keys import KeyCodec, KeyFilter
from tillhouse.llm.texts import WordBatch, iter_chunks
from tillhouse.runtime.session import shuffle_partitions

# A symbol is either a 64-bit word hash or this sentinel, which terminates every text and marks the
# start of a text when used as a context.
BOUNDARY_SYMBOL = 0

# Occurrences to buffer before aggregating, both in map tasks and per shard after the shuffle.
_OCCURRENCES_PER_TALLY = 1_000_000

_MAX_FILTER_BYTES = 2**26
_FILTER_BYTES_PER_KEY = 2

_COUNTS_SCHEMA = "key bigint, context bigint, parent_key bigint, count bigint"
_PACKED_SCHEMA = (
    "shard bigint, pairs bigint, contexts binary, parents binary, counts binary"
)

PairCounts = tuple[np.ndarray, np.ndarray, np.ndarray]


def texts_to_symbols(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return word hashes delimited by boundary symbols, and each text's first token offset."""
    words = WordBatch(texts)
    token_offsets = words.offsets + np.arange(len(words.offsets)) + 1
    return np.insert(words.hashes, words.offsets, BOUNDARY_SYMBOL), token_offsets


def iter_ngram_keys(symbols: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For n = 1, 2, ..., yield all n-gram keys and a mask of the n-grams within a single text."""
    keys = mix64(symbols + 1)
    within_text = np.ones(len(symbols), bool)
    can_extend, last_symbols = within_text, symbols
    while True:
        yield keys, within_text
        keys = hash_combine(keys[:-1], keys[1:])
        within_text = can_extend[:-1]
        last_symbols = last_symbols[1:]
        can_extend = within_text & (last_symbols != BOUNDARY_SYMBOL)


def build_key_filter(df: DataFrame, num_keys: int) -> KeyFilter:
    """Build a size-capped Bloom filter over the `key` column of `df`, which has `num_keys` rows."""
    return KeyFilter.of(
        df, num_keys, min(num_keys * _FILTER_BYTES_PER_KEY, _MAX_FILTER_BYTES)
    )


def count_symbols(texts: DataFrame) -> DataFrame:
    """Return the `key` and `count` of each distinct token in the texts."""

    def extract_unigram_keys(symbols: np.ndarray) -> np.ndarray:
        keys, _ = next(iter_ngram_keys(symbols[1:]))
        return keys

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for unigram_keys in _iter_occurrence_batches(batches, extract_unigram_keys):
            keys, counts = np.unique(unigram_keys, return_counts=True)
            yield pa.record_batch({"key": keys, "count": counts})

    partial_counts_df = texts.mapInArrow(count_partition, "key bigint, count bigint")
    return partial_counts_df.groupBy("key").agg(F.sum("count").alias("count"))


def count_successors(
    texts: DataFrame,
    frequent_ngrams: KeyFilter,
    codec: KeyCodec,
    context_length: int,
    num_occurrences: int,
    min_count: int,
) -> DataFrame:
    """Count successors of the contexts of one length, which occur `num_occurrences` times in total.

    `frequent_ngrams` is a Bloom filter of the n-grams of that length that reach `min_count`. A
    context-successor pair cannot be more frequent than its context or its parent, so it is counted
    only if both pass the filter. False positives add work, but are then dropped by `min_count`.

    Most pairs occur only once per task, so they are shuffled as packed arrays, one row per shard,
    with keys compressed by `codec`. Sharding by the hash of the pair spreads a frequent context
    across all shards, which avoids skew.

    Returns:
        The `key`, `context`, `parent_key` and `count` of each pair seen at least `min_count` times.
    """
    num_shards = num_occurrences // _OCCURRENCES_PER_TALLY + shuffle_partitions(
        texts.sparkSession
    )

    def extract_pairs(symbols: np.ndarray) -> np.ndarray:
        (keys, _), (_, within_text) = islice(
            iter_ngram_keys(symbols), context_length - 1, context_length + 1
        )
        is_frequent = frequent_ngrams.contains(keys)
        starts = np.flatnonzero(within_text & is_frequent[:-1] & is_frequent[1:])
        return np.stack([keys[starts], keys[starts + 1]])

    def count_and_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for contexts, parents in _iter_occurrence_batches(batches, extract_pairs):
            pair_counts = _merge_counts(
                [(contexts, parents, np.ones(len(contexts), np.int8))]
            )
            shards = ((hash_combine(*pair_counts[:2]) >> 32) + 2**31) * num_shards >> 32
            offsets = np.flatnonzero(np.diff(shards, prepend=-1, append=-1))
            rows = [
                _pack_counts(
                    int(shards[start]),
                    tuple(column[start:end] for column in pair_counts),
                    codec,
                )
                for start, end in pairwise(offsets)
            ]
            yield pa.RecordBatch.from_pylist(rows)

    def aggregate_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, num_unmerged = [], 0
        for row in (row for batch in batches for row in batch.to_pylist()):
            if num_unmerged >= _OCCURRENCES_PER_TALLY:
                buffer, num_unmerged = [_merge_counts(buffer)], 0
            buffer.append(_unpack_counts(row, codec))
            num_unmerged += row["pairs"]
        pair_counts = _merge_counts(buffer)
        yield _to_counts_batch(
            tuple(column[pair_counts[2] >= min_count] for column in pair_counts)
        )

    return (
        texts.mapInArrow(count_and_shard, _PACKED_SCHEMA)
        .groupBy("shard")
        .applyInArrow(aggregate_shard, _COUNTS_SCHEMA)
    )


def _iter_occurrence_batches(
    batches: Iterable[pa.RecordBatch], extract: Callable[[np.ndarray], np.ndarray]
) -> Iterator[np.ndarray]:
    """Apply `extract` to the symbols and yield non-empty batches, concatenated on the last axis."""
    buffer, num_buffered = [], 0
    for chunk in iter_chunks(batches):
        symbols, _ = texts_to_symbols(chunk["text"])
        buffer.append(extract(symbols))
        num_buffered += buffer[-1].shape[-1]
        if num_buffered >= _OCCURRENCES_PER_TALLY:
            occurrences = np.concatenate(buffer, axis=-1)
            buffer = []
            num_buffered = 0
            yield occurrences
    if num_buffered:
        yield np.concatenate(buffer, axis=-1)


def _merge_counts(partial_counts: list[PairCounts]) -> PairCounts:
    """Sum the counts for each distinct pair and return the pairs sorted by key."""
    contexts, parents, counts = map(np.concatenate, zip(*partial_counts))
    keys = hash_combine(contexts, parents)
    order = np.argsort(keys)
    keys = keys[order]
    starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    unique_indices = order[starts]
    return (
        contexts[unique_indices],
        parents[unique_indices],
        np.add.reduceat(counts[order], starts, dtype=np.int64),
    )


def _pack_counts(shard: int, pair_counts: PairCounts, codec: KeyCodec) -> dict:
    """Serialize pairs to a row with one byte per count, appending counts >= 255 in full."""
    contexts, parents, counts = pair_counts
    clipped_counts = np.minimum(counts, 255).astype(np.uint8)
    return {
        "shard": shard,
        "pairs": len(counts),
        "contexts": codec.encode(contexts),
        "parents": codec.encode(parents),
        "counts": clipped_counts.tobytes() + counts[clipped_counts == 255].tobytes(),
    }


def _unpack_counts(row: dict, codec: KeyCodec) -> PairCounts:
    num_pairs = row["pairs"]
    counts = np.frombuffer(row["counts"], np.uint8, num_pairs).astype(np.int64)
    counts[counts == 255] = np.frombuffer(row["counts"][num_pairs:], np.int64)
    return (
        codec.decode(row["contexts"], num_pairs),
        codec.decode(row["parents"], num_pairs),
        counts,
    )


def _to_counts_batch(pair_counts: PairCounts) -> pa.RecordBatch:
    contexts, parents, counts = pair_counts
    return pa.record_batch(
        {
            "key": hash_combine(contexts, parents),
            "context": contexts,
            "parent_key": parents,
            "count": counts,
        }
    )
