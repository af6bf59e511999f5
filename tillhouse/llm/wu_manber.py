"""Multi-pattern matching (Wu and Manber, 1994), with words as the alphabet.

A cursor hashes the last block of words in a candidate match. The shift table gives the distance
it can advance without skipping a match; patterns ending in that block are compared with the text
only when the shift is 0. Many cursors scan separate ranges of the text in lockstep, so each step
is a few vectorized operations.
"""

from __future__ import annotations

import numpy as np
import pyarrow.compute as pc

from tillhouse.llm.arrays import hash_combine
from tillhouse.llm.texts import WordBatch

_WORDS_PER_CURSOR = 128
_SLOTS_PER_PATTERN = 32


class PatternSet:
    """Distinct patterns of equal length, each given by the index of its first word in `source`."""

    def __init__(
        self, source: WordBatch, pattern_starts: np.ndarray, length: int
    ) -> None:
        self.length = length
        self._source = source
        self._firsts = pattern_starts
        self._block = min(3, (length + 1) // 2)
        self._last_block = length - self._block

        self._shifts = np.full(
            _SLOTS_PER_PATTERN * len(pattern_starts), self._last_block + 1, np.uint8
        )
        for offset in range(self._last_block + 1):
            slots = self._blocks(source, pattern_starts + offset) % len(self._shifts)
            self._shifts[slots] = self._last_block - offset

        buckets = self._buckets(source, pattern_starts)
        self._by_bucket = np.argsort(buckets)
        self._sorted_buckets = buckets[self._by_bucket]

    def occurrences(self, words: WordBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return the start word index and pattern index of every match contained in one text."""
        starts = self._stops(words)
        text_ends = words.offsets[np.searchsorted(words.offsets, starts, side="right")]
        starts = starts[starts + self.length <= text_ends]
        buckets = self._buckets(words, starts)
        bucket_pos = np.searchsorted(self._sorted_buckets, buckets, side="left")
        bucket_end = np.searchsorted(self._sorted_buckets, buckets, side="right")

        pattern_ids = np.full(len(starts), -1)
        pending = np.flatnonzero(bucket_pos < bucket_end)
        while len(pending):
            candidate_ids = self._by_bucket[bucket_pos[pending]]
            is_match = self._are_equal(
                words, starts[pending], self._firsts[candidate_ids]
            )
            pattern_ids[pending[is_match]] = candidate_ids[is_match]
            bucket_pos[pending] += 1
            pending = pending[~is_match & (bucket_pos[pending] < bucket_end[pending])]
        return starts[pattern_ids >= 0], pattern_ids[pattern_ids >= 0]

    def _stops(self, words: WordBatch) -> np.ndarray:
        """Return the candidate start positions that the shift table does not rule out."""
        num_positions = len(words.hashes) - self.length + 1
        cursors = np.arange(0, num_positions, _WORDS_PER_CURSOR)
        limits = np.minimum(cursors + _WORDS_PER_CURSOR, num_positions)
        candidates = [cursors[:0]]
        while len(cursors):
            slots = self._blocks(words, cursors + self._last_block) % len(self._shifts)
            shifts = self._shifts[slots]
            candidates.append(cursors[shifts == 0])
            cursors = cursors + np.maximum(shifts, 1)
            is_active = cursors < limits
            cursors = cursors[is_active]
            limits = limits[is_active]
        return np.concatenate(candidates)

    def _blocks(self, words: WordBatch, starts: np.ndarray) -> np.ndarray:
        hashes = words.hashes[starts]
        for offset in range(1, self._block):
            hashes = hash_combine(hashes, words.hashes[starts + offset])
        return hashes

    def _buckets(self, words: WordBatch, starts: np.ndarray) -> np.ndarray:
        """Hash the last and first blocks together, since many patterns share a suffix."""
        return hash_combine(
            self._blocks(words, starts + self._last_block), self._blocks(words, starts)
        )

    def _are_equal(
        self, words: WordBatch, starts: np.ndarray, pattern_starts: np.ndarray
    ) -> np.ndarray:
        """Compare candidates with patterns by word hash, then verify hash matches by their bytes."""
        pattern_idx, text_idx = (
            start[:, None] + np.arange(self.length)
            for start in (pattern_starts, starts)
        )
        is_match = (self._source.hashes[pattern_idx] == words.hashes[text_idx]).all(
            axis=1
        )
        if is_match.any():
            bytes_equal = pc.equal(
                self._source.spellings(pattern_idx[is_match].ravel()),
                words.spellings(text_idx[is_match].ravel()),
            )
            is_match[is_match] = (
                np.asarray(bytes_equal).reshape(-1, self.length).all(axis=1)
            )
        return is_match
