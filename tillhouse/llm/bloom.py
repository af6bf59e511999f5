"""Bloom filters built with Spark, and filter cascades that are exact over a known key universe.

A cascade (Larisch et al., "CRLite", 2017) starts with a filter of the listed keys. The second level
stores the first level's false positives from the universe, the third stores the listed keys that
are false positives of the second, and so on until no false positives remain.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.arrays import bytes_and_offsets, hash_slices, group_by_segment, mix64
from tillhouse.runtime.scratch import materialize_with_count, scratch_scope

# Capped because the entire cascade is sent to every task.
MAX_CASCADE_BYTES = 2**28

# Upper bound per listed key across all levels, for a universe up to 10^14 times the list size.
_MAX_BYTES_PER_KEY = 10

_LEVEL_ERROR_RATE = 1 / 64

# A filter is split into segments of at most this size. Each key sets bits in only one segment.
_SEGMENT_BYTES = 2**15


@dataclass(frozen=True)
class BloomFilter:
    """A Bloom filter over 64-bit hashes, with one segment per row of `words`."""

    words: np.ndarray
    probes: int

    def contains(self, hashes: np.ndarray) -> np.ndarray:
        """Return a boolean membership mask for `hashes`, which may include false positives."""
        candidates = np.arange(len(hashes))
        for probe in range(self.probes):
            word_idx, mask = _probe_word_and_mask(
                hashes[candidates], probe, self.words.shape[1]
            )
            candidates = candidates[
                self.words[hashes[candidates] % len(self.words), word_idx] & mask != 0
            ]
        return np.bincount(candidates, minlength=len(hashes)) > 0


def bloom_size_bytes(num_keys: int, error_rate: float) -> int:
    """Return the filter size in bytes for `num_keys` keys at the given false positive rate."""
    return math.ceil(-num_keys * math.log(error_rate) / math.log(2) ** 2 / 8)


def build_bloom_filter(
    hashes: DataFrame, num_keys: int, size_bytes: int
) -> BloomFilter:
    """Build a filter of the given size from a single-column DataFrame of `num_keys` hashes."""
    num_segments = size_bytes // _SEGMENT_BYTES + 1
    num_words = size_bytes // num_segments // 8 + 1
    num_probes = max(
        1, round(math.log(2) * 64 * num_segments * num_words / max(num_keys, 8))
    )

    def set_bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = np.zeros(num_words, np.int64)
        for batch in batches:
            for probe in range(num_probes):
                np.bitwise_or.at(
                    words,
                    *_probe_word_and_mask(batch["hash"].to_numpy(), probe, num_words),
                )
        yield pa.record_batch(
            {"segment": batch["segment"][:1], "bits": [words.tobytes()]}
        )

    segmented = hashes.toDF("hash").withColumn(
        "segment", F.pmod("hash", F.lit(num_segments))
    )
    bitmaps = segmented.groupBy("segment").applyInArrow(
        set_bits, "segment bigint, bits binary"
    )
    words = np.zeros((num_segments, num_words), np.int64)
    for segment, bits in bitmaps.collect():
        words[segment] = np.frombuffer(bits, np.int64)
    return BloomFilter(words, num_probes)


@dataclass(frozen=True)
class BloomCascade:
    """A filter cascade that is exact within its universe. Other keys may be false positives."""

    levels: tuple[BloomFilter, ...]

    def contains(self, keys: pa.Array) -> np.ndarray:
        """Return a boolean membership mask. A key is listed if it passes an odd number of levels."""
        is_listed = np.zeros(len(keys), bool)
        candidates = np.arange(len(keys))
        for depth, level in enumerate(self.levels):
            candidates = candidates[
                level.contains(_hash_keys(keys.take(candidates), depth))
            ]
            is_listed[candidates] = depth % 2 == 0
        return is_listed

    def listed_among(self, keys: Column) -> Column:
        """Filter an array column to the keys that are listed."""

        def filter_listed(key_arrays: pa.Array) -> pa.Array:
            flat_keys = key_arrays.flatten()
            row_indices = key_arrays.value_parent_indices().to_numpy()
            is_listed = self.contains(flat_keys)
            return group_by_segment(
                flat_keys.filter(is_listed), row_indices[is_listed], len(key_arrays)
            )

        return F.arrow_udf(filter_listed, "array<string>")(keys)


def build_partitioned_cascades(
    listed: DataFrame, universe: DataFrame, max_bytes: int = MAX_CASCADE_BYTES
) -> Iterator[BloomCascade]:
    """Hash-partition the listed keys and lazily build a cascade per partition (at least one)."""
    num_partitions = listed.count() * _MAX_BYTES_PER_KEY // max_bytes + 1
    for partition in range(num_partitions):
        partition_keys = listed.filter(
            F.pmod(F.xxhash64("key"), F.lit(num_partitions)) == partition
        )
        yield build_cascade(partition_keys, universe, max_bytes)


@scratch_scope()
def build_cascade(
    listed: DataFrame, universe: DataFrame, max_bytes: int = MAX_CASCADE_BYTES
) -> BloomCascade:
    """Build a cascade of the `key` strings in `listed` that is exact for every key in `universe`.

    Duplicate keys are allowed and nulls are ignored. The first level is sized to produce no more
    false positives than there are listed keys, so the cascade grows only logarithmically with the
    universe, and only keys that pass that level are shuffled.

    Raises:
        ValueError: If the cascade would be larger than `max_bytes`.
    """
    included, num_keys = materialize_with_count(
        listed.select("key").dropna().distinct(), "listed-keys"
    )
    if not num_keys:
        return BloomCascade(())
    candidates = universe.select("key").dropna()
    error_rate = min(num_keys / max(candidates.count(), 1), _LEVEL_ERROR_RATE)
    levels: list[BloomFilter] = []
    while num_keys:
        size_bytes = bloom_size_bytes(num_keys, error_rate)
        if size_bytes + sum(level.words.nbytes for level in levels) > max_bytes:
            raise ValueError(
                f"the listed keys need over {max_bytes} bytes; apply them in parts"
            )
        level, matches = _build_cascade_level(
            included, candidates, num_keys, size_bytes, len(levels)
        )
        false_positives = (
            matches if levels else matches.distinct().join(included, "key", "left_anti")
        )
        levels.append(level)
        candidates = included
        error_rate = _LEVEL_ERROR_RATE
        included, num_keys = materialize_with_count(false_positives, "false-positives")
    return BloomCascade(tuple(levels))


def _build_cascade_level(
    included: DataFrame,
    candidates: DataFrame,
    num_keys: int,
    size_bytes: int,
    depth: int,
) -> tuple[BloomFilter, DataFrame]:
    """Return a filter of the `included` keys and the `candidates` that pass it."""

    def compute_hashes(keys: pa.Array) -> pa.Array:
        return pa.array(_hash_keys(keys, depth))

    level = build_bloom_filter(
        included.select(F.arrow_udf(compute_hashes, "bigint")("key")),
        num_keys,
        size_bytes,
    )

    def might_contain(keys: pa.Array) -> pa.Array:
        return pa.array(level.contains(_hash_keys(keys, depth)))

    return level, candidates.filter(F.arrow_udf(might_contain, "boolean")("key"))


def _hash_keys(keys: pa.Array, depth: int) -> np.ndarray:
    """Hash keys with a per-level seed, so collisions do not carry over to the next level."""
    data, offsets = bytes_and_offsets(keys)
    return hash_slices(data, offsets[:-1], offsets[1:], seed=depth)


def _probe_word_and_mask(
    hashes: np.ndarray, probe: int, num_words: int
) -> tuple[np.ndarray, np.ndarray]:
    probe_hashes = mix64(hashes + probe)
    return (probe_hashes >> 6) % num_words, np.int64(1) << (probe_hashes & 63)
