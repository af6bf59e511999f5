"""Detect and drop documents contaminated with benchmark text.

Words are runs of letters, digits and non-ASCII characters, with A-Z lowercased. Every word n-gram
of a benchmark item is searched for, and items shorter than the window are matched in full. The
search index is sent to the tasks that scan the corpus, so no text is shuffled. A benchmark too
large for one index is partitioned, with one pass over the corpus per partition.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.arrays import (
    group_by_segment,
    lengths_to_offsets,
    concat_ranges,
    make_struct_array,
)
from tillhouse.llm.corpus import ROW_KEY, with_row_key
from tillhouse.llm.texts import ALPHANUMERIC, WordBatch, apply_text_udf, text_bytes
from tillhouse.llm.wu_manber import PatternSet
from tillhouse.operators.lookup import lookup_join
from tillhouse.runtime.scratch import materialize

WINDOW_WORDS = 10

# Bytes of benchmark text indexed per pass. The index takes about twenty times as much memory.
BYTES_PER_PASS = 2**23

_RESULT_SCHEMA = "n_words bigint, hit_words array<bigint>, item_ids array<string>"


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    bytes_per_pass: int = BYTES_PER_PASS,
) -> DataFrame:
    """Find all n-gram matches against a benchmark (`item_id`, `text`) in each document.

    Null or empty text in either input has no words, and long texts are never truncated. Each input
    row produces one result, even if its id is null or duplicated. Items that share an id are
    reported once, and items with a null id contribute to `hit_words` but not `item_ids`. Either
    input may be empty, and other columns are ignored.

    Returns:
        `doc_id`, `n_words`, `hit_words` (ascending positions of the matched words) and `item_ids`
        (sorted ids of the matched items, as strings).
    """
    keyed = with_row_key(documents)
    pass_results = (
        keyed.select("doc_id", *ROW_KEY, match_col.alias("found"))
        .select("*", "found.*")
        .drop("found")
        for match_col in _iter_match_columns(benchmark, window, bytes_per_pass)
    )
    result = next(pass_results)
    for pass_result in pass_results:
        hits = pass_result.filter("size(hit_words) > 0").dropDuplicates(ROW_KEY)
        hits = hits.select(*ROW_KEY, F.struct("hit_words", "item_ids").alias("more"))
        merged_cols = {
            name: F.coalesce(F.sort_array(F.array_union(name, f"more.{name}")), name)
            for name in ("hit_words", "item_ids")
        }
        joined = lookup_join(
            materialize(result, "hits"), materialize(hits, "more-hits"), how="left"
        )
        result = joined.withColumns(merged_cols).drop("more")
    return result.drop(*ROW_KEY)


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    bytes_per_pass: int = BYTES_PER_PASS,
) -> DataFrame:
    """Return the rows with no `find_contamination` matches, preserving all columns."""
    for pass_index, match_col in enumerate(
        _iter_match_columns(benchmark, window, bytes_per_pass)
    ):
        # Materialize between passes so that a task never holds two indexes in memory.
        remaining = (
            materialize(documents, "uncontaminated") if pass_index else documents
        )
        documents = remaining.filter(F.size(match_col.hit_words) == 0)
    return documents


def _iter_match_columns(
    benchmark: DataFrame, window: int, bytes_per_pass: int
) -> Iterator[Column]:
    """Yield a column of matches in `text` for each benchmark partition (at least one)."""
    if not 1 <= window <= 255:
        raise ValueError("a window has 1 to 255 words")
    items = benchmark.select(
        F.col("item_id").cast("string").alias("item_id"), text_bytes()
    )
    items = items.filter("length(text) > 0").distinct()
    num_partitions = (
        items.agg(F.sum(F.length("text"))).first()[0] or 0
    ) // bytes_per_pass + 1
    for partition in range(num_partitions):
        partition_items = items.filter(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(num_partitions)) == partition
        ).toArrow()
        yield apply_text_udf(
            _BenchmarkIndex(partition_items, window).search, _RESULT_SCHEMA
        )


class _BenchmarkIndex:
    """A search index grouped by n-gram length, so short items do not slow down the other searches."""

    def __init__(self, items: pa.Table, window: int) -> None:
        items = items.sort_by("item_id")
        encoded_ids = items["item_id"].combine_chunks().dictionary_encode()
        self._item_ids = encoded_ids.dictionary
        item_codes = encoded_ids.indices.fill_null(-1).to_numpy()

        words = WordBatch(items["text"].combine_chunks(), ALPHANUMERIC)
        lengths = np.minimum(words.counts, window)
        self._groups = []
        for length in np.unique(lengths[lengths > 0]).tolist():
            item_rows = np.flatnonzero(lengths == length)
            ngram_counts = words.counts[item_rows] - length + 1
            starts = concat_ranges(words.offsets[item_rows], ngram_counts)
            ngram_rows = np.repeat(item_rows, ngram_counts)
            self._groups.append(
                _WindowGroup(words, starts, item_codes[ngram_rows], length)
            )

    def search(self, texts: pa.Array) -> pa.StructArray:
        words = WordBatch(texts, ALPHANUMERIC)
        text_indices = words.owners()
        is_hit = np.zeros(len(words.hashes), bool)
        match_pairs = [np.empty((0, 2), np.int64)]
        for group in self._groups:
            starts, pattern_ids = group.patterns.occurrences(words)
            is_hit[starts[:, None] + np.arange(group.patterns.length)] = True
            match_pairs.append(group.texts_and_items(text_indices[starts], pattern_ids))
        matched_texts, item_codes = _distinct_pairs(*np.concatenate(match_pairs).T)
        hits = np.flatnonzero(is_hit)
        return make_struct_array(
            n_words=words.counts,
            hit_words=group_by_segment(
                hits - words.offsets[text_indices[hits]], text_indices[hits], len(texts)
            ),
            item_ids=group_by_segment(
                self._item_ids.take(item_codes), matched_texts, len(texts)
            ),
        )


class _WindowGroup:
    """Distinct n-grams of one length, mapped to the benchmark items that contain them."""

    def __init__(
        self, words: WordBatch, starts: np.ndarray, item_codes: np.ndarray, length: int
    ) -> None:
        vocabulary = words.spellings(np.arange(len(words.hashes))).dictionary_encode()
        word_codes = vocabulary.indices.to_numpy()
        ngram_ids = np.zeros(len(starts), np.int64)
        for offset in range(length):
            prefix_keys = ngram_ids << 32 | word_codes[starts + offset]
            _, unique_indices, ngram_ids = np.unique(
                prefix_keys, return_index=True, return_inverse=True
            )
        self.patterns = PatternSet(words, starts[unique_indices], length)
        pattern_ids, self._items = _distinct_pairs(
            ngram_ids[item_codes >= 0], item_codes[item_codes >= 0]
        )
        self._item_offsets = lengths_to_offsets(
            np.bincount(pattern_ids, minlength=len(unique_indices))
        )

    def texts_and_items(self, texts: np.ndarray, pattern_ids: np.ndarray) -> np.ndarray:
        """Expand (text, pattern) matches into (text, item) rows."""
        texts, pattern_ids = _distinct_pairs(texts, pattern_ids)
        starts = self._item_offsets[pattern_ids]
        counts = self._item_offsets[pattern_ids + 1] - starts
        return np.column_stack(
            [np.repeat(texts, counts), self._items[concat_ranges(starts, counts)]]
        )


def _distinct_pairs(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    return np.divmod(np.unique(left << 32 | right), 2**32)
