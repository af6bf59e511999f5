"""Shingle sets, bottom-k sketches, and similarity matching within a bounded batch of sets.

Each set is a sorted array of 64-bit shingle hashes, so its sketch is a prefix of that array.
The k smallest values in the union of two sets are a uniform sample of that union, and the two
sketches show which of them are shared (Broder, "On the resemblance and containment of documents").
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from tillhouse.llm.arrays import (
    hash_combine,
    group_by_segment,
    mix64,
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    make_struct_array,
    segment_sums,
)
from tillhouse.llm.texts import WordBatch, apply_text_udf


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and sketch accuracy settings for near-duplicate detection.

    Attributes:
        shingle_words: Words per shingle. A shorter text with at least one word is a single shingle.
        percent: Minimum Jaccard similarity, as a percentage, for two shingle sets to match.
        sketch_size: Number of smallest hashes kept in a sketch.
        miss_probability: Upper bound on the probability that sketches miss a matching pair. It is
            reached only at exactly the threshold, and the probability falls steeply above it.
    """

    shingle_words: int = 5
    percent: int = 75
    sketch_size: int = 64
    miss_probability: float = 1e-7

    def __post_init__(self) -> None:
        if (
            self.shingle_words < 1
            or not 0 < self.percent <= 100
            or self.least_estimate <= 0
        ):
            raise ValueError(f"no sketch can find the links of {self}")

    @property
    def least_estimate(self) -> float:
        """The minimum Jaccard estimate for a candidate pair, computed as a binomial quantile."""
        size = self.sketch_size
        threshold = self.percent / 100
        pmf = (
            math.comb(size, n) * threshold**n * (1 - threshold) ** (size - n)
            for n in range(size)
        )
        return sum(tail <= self.miss_probability for tail in accumulate(pmf)) / size


def shingle_set(similarity: SimilarityConfig) -> Column:
    """Return the shingle set of `text`, splitting words on ASCII whitespace and lowercasing A-Z."""

    def compute_sets(texts: pa.Array) -> pa.Array:
        shingles, offsets = _compute_shingle_sets(texts, similarity.shingle_words)
        return group_by_segment(shingles, offsets_to_segment_ids(offsets), len(texts))

    return apply_text_udf(compute_sets, "array<bigint>")


def shingle_summary(similarity: SimilarityConfig) -> Column:
    """Return the `size`, 128-bit fingerprint and `sketch` of the shingle set of `text`."""

    def compute_summaries(texts: pa.Array) -> pa.Array:
        shingles, offsets = _compute_shingle_sets(texts, similarity.shingle_words)
        sizes = np.diff(offsets)
        sketch_indices = concat_ranges(
            offsets[:-1], np.minimum(sizes, similarity.sketch_size)
        )
        return make_struct_array(
            size=sizes,
            set_high=segment_sums(shingles, offsets),
            set_low=segment_sums(mix64(shingles), offsets),
            sketch=group_by_segment(
                shingles[sketch_indices],
                offsets_to_segment_ids(offsets)[sketch_indices],
                len(texts),
            ),
        )

    return apply_text_udf(
        compute_summaries,
        "size bigint, set_high bigint, set_low bigint, sketch array<bigint>",
    )


def _compute_shingle_sets(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    words = WordBatch(texts)
    counts = np.maximum(words.counts - shingle_words + 1, np.minimum(words.counts, 1))
    starts = concat_ranges(words.offsets[:-1], counts)
    text_ends = np.repeat(words.offsets[1:], counts)
    padded = np.pad(words.hashes, (0, shingle_words))
    shingles = words.hashes[starts]
    for offset in range(1, shingle_words):
        shingles = hash_combine(
            shingles, padded[starts + offset] * (starts + offset < text_ends)
        )

    offsets = lengths_to_offsets(counts)
    for start, end in pairwise(offsets.tolist()):
        shingles[start:end].sort()
    is_first = np.ones(len(shingles), bool)
    is_first[1:] = shingles[1:] != shingles[:-1]
    is_first[offsets[:-1][counts > 0]] = True
    return shingles[is_first], lengths_to_offsets(is_first)[offsets]


def merge_linked_labels(
    sets: pa.ListArray,
    labels: np.ndarray,
    similarity: SimilarityConfig,
    sides: np.ndarray | None = None,
) -> np.ndarray:
    """Assign each non-empty set the smallest label reachable through matches or shared labels.

    Sets that already share a label are not compared, so a group of near-duplicates costs one
    comparison per member. If `sides` contains both 0 and 1, same-side pairs are also skipped.
    """
    index = _SetIndex(sets, similarity.sketch_size)
    labels = labels.copy()
    min_estimate = similarity.least_estimate
    for set_id, candidates in _iter_comparison_pairs(
        np.zeros_like(labels) if sides is None else sides
    ):
        candidates = candidates[labels[candidates] != labels[set_id]]
        if len(candidates):
            candidates = candidates[
                index.sketch_overlaps(set_id)[candidates] >= min_estimate
            ]
        if len(candidates):
            candidates = candidates[index.estimates(set_id, candidates) >= min_estimate]
            intersection, union = index.exact_sizes(set_id, candidates)
            linked_labels = labels[
                np.append(
                    candidates[100 * intersection >= similarity.percent * union], set_id
                )
            ]
            labels[np.isin(labels, linked_labels)] = linked_labels.min()
    return labels


def _iter_comparison_pairs(sides: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Pair each set on the smaller side with the larger side, or with later sets if one-sided."""
    smaller, larger = sorted(
        (np.flatnonzero(sides == side) for side in (0, 1)), key=len
    )
    if len(smaller):
        return ((set_id, larger) for set_id in smaller)
    return ((set_id, larger[set_id + 1 :]) for set_id in larger[:-1])


class _SetIndex:
    """Sets with order-preserving dictionary encoding, plus an inverted index of sketch values."""

    def __init__(self, sets: pa.ListArray, sketch_size: int) -> None:
        unique_hashes, self._codes = np.unique(
            sets.flatten().to_numpy(), return_inverse=True
        )
        self._sizes = sets.value_lengths().to_numpy().astype(np.int64)
        self._starts = lengths_to_offsets(self._sizes)[:-1]
        self._marks = np.zeros(len(unique_hashes), bool)

        self._filler = len(unique_hashes)
        self._retained = np.minimum(self._sizes, sketch_size)
        set_ids, positions = np.nonzero(
            np.arange(sketch_size) < self._retained[:, None]
        )
        values = self._codes[self._starts[set_ids] + positions]
        self._sketches = np.full((len(sets), sketch_size), self._filler, np.int32)
        self._sketches[set_ids, positions] = values

        self._holders = set_ids[np.argsort(values)]
        self._list_lengths = np.bincount(values)
        self._list_starts = lengths_to_offsets(self._list_lengths)

    def sketch_overlaps(self, set_id: int) -> np.ndarray:
        """Return the fraction of this set's sketch in each sketch, an upper bound on `estimates`."""
        values = self._sketches[set_id, : self._retained[set_id]]
        matched_ids = self._holders[
            concat_ranges(self._list_starts[values], self._list_lengths[values])
        ]
        return np.bincount(matched_ids, minlength=len(self._sizes)) / len(values)

    def estimates(self, set_id: int, candidates: np.ndarray) -> np.ndarray:
        """Estimate Jaccard similarity as the fraction of each union sketch present in both sets."""
        sketches = self._sketches[candidates]
        merged = np.sort(
            np.hstack(
                [sketches, np.broadcast_to(self._sketches[set_id], sketches.shape)]
            )
        )
        is_first = np.diff(merged, prepend=-1) > 0
        is_sampled = (np.cumsum(is_first, axis=1) <= sketches.shape[1]) & (
            merged != self._filler
        )
        return (is_sampled & ~is_first).sum(axis=1) / (is_sampled & is_first).sum(
            axis=1
        )

    def exact_sizes(
        self, set_id: int, candidates: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the exact intersection and union sizes between a set and each candidate."""
        codes = self._codes[
            self._starts[set_id] : self._starts[set_id] + self._sizes[set_id]
        ]
        sizes = self._sizes[candidates]
        self._marks[codes] = True
        is_shared = self._marks[
            self._codes[concat_ranges(self._starts[candidates], sizes)]
        ]
        self._marks[codes] = False
        intersection_sizes = segment_sums(is_shared, lengths_to_offsets(sizes))
        return intersection_sizes, len(codes) + sizes - intersection_sizes
