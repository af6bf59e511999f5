"""Size-bounded tables for membership tests and key compression with one memory access per key.

Keys are already well-mixed 64-bit hashes, so their bits index the tables without rehashing.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.arrays import mix64

_SEGMENT_WORDS = 2**12
_NUM_BIT_PATTERNS = 2**13
_MAX_PROBES = 6

# Each key has a three-byte code: its slot index, or this escape code if it is stored in full.
_ESCAPE_CODE = 2**24 - 1
_MOST_SLOTS = 2**21


@dataclass(frozen=True)
class KeyFilter:
    """A blocked Bloom filter with one 64-bit word per block (Putze, Sanders, Singler, 2007)."""

    words: np.ndarray
    patterns: np.ndarray

    @classmethod
    def of(cls, df: DataFrame, num_keys: int, size_bytes: int) -> KeyFilter:
        """Build a filter of about `size_bytes` from the `num_keys` values in the `key` column."""
        num_words = size_bytes // 8 + 1
        random_bits, patterns = mix64(np.arange(1, _NUM_BIT_PATTERNS + 1)), np.zeros(
            _NUM_BIT_PATTERNS, np.int64
        )
        for probe in range(min(32 * num_words // max(num_keys, 1) + 1, _MAX_PROBES)):
            patterns |= 1 << (random_bits >> 6 * probe & 63)

        def set_bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            words = np.zeros(_SEGMENT_WORDS, np.int64)
            for batch in batches:
                keys = batch["key"].to_numpy()
                word_indices = _word_index(keys, num_words) % _SEGMENT_WORDS
                np.bitwise_or.at(
                    words, word_indices, patterns[keys & _NUM_BIT_PATTERNS - 1]
                )
            yield pa.record_batch(
                {"segment": batch["segment"][:1], "bits": [words.tobytes()]}
            )

        word_index_sql = f"shiftright(shiftrightunsigned(key, 32) * {num_words}L, 32)"
        keys_df = df.selectExpr(
            "key", f"{word_index_sql} DIV {_SEGMENT_WORDS} AS segment"
        )
        segments_df = keys_df.groupBy("segment").applyInArrow(
            set_bits, "segment bigint, bits binary"
        )
        words = np.zeros((num_words // _SEGMENT_WORDS + 1, _SEGMENT_WORDS), np.int64)
        for segment, bits in segments_df.collect():
            words[segment] = np.frombuffer(bits, np.int64)
        return cls(words.ravel()[:num_words], patterns)

    def contains(self, keys: np.ndarray) -> np.ndarray:
        """Return a membership mask for `keys`, which may include false positives."""
        patterns = self.patterns.take(keys & _NUM_BIT_PATTERNS - 1)
        return (
            self.words.take(_word_index(keys, len(self.words))) & patterns == patterns
        )


@dataclass(frozen=True)
class KeyCodec:
    """A lossless dictionary codec that stores frequent keys in three bytes and others in full."""

    slots: np.ndarray

    @classmethod
    def of(cls, df: DataFrame, num_keys: int) -> KeyCodec:
        """Assign each `key` a slot by its low bits, resolving collisions by highest `count`."""
        slots = np.zeros(min(4 << num_keys.bit_length(), _MOST_SLOTS), np.int64)
        by_slot = df.groupBy(F.col("key").bitwiseAND(len(slots) - 1))
        top_keys_df = by_slot.agg(F.max_by("key", "count").alias("key")).select("key")
        keys = top_keys_df.toArrow()["key"].to_numpy()
        slots[keys & len(slots) - 1] = keys
        return cls(slots)

    def encode(self, keys: np.ndarray) -> bytes:
        """Encode `keys` as bytes."""
        slot_indices = keys & len(self.slots) - 1
        is_escaped = self.slots.take(slot_indices) != keys
        codes = np.where(is_escaped, _ESCAPE_CODE, slot_indices)
        parts = (
            keys[is_escaped],
            codes.astype(np.uint16),
            (codes >> 16).astype(np.uint8),
        )
        return b"".join(part.tobytes() for part in parts)

    def decode(self, data: bytes, num_keys: int) -> np.ndarray:
        """Decode the `num_keys` keys stored in `data`."""
        low_bits = np.frombuffer(data, np.uint16, num_keys, len(data) - 3 * num_keys)
        high_bits = np.frombuffer(data, np.uint8, num_keys, len(data) - num_keys)
        codes = high_bits.astype(np.int64) << 16 | low_bits
        keys = self.slots.take(codes, mode="clip")
        escaped_indices = np.flatnonzero(codes == _ESCAPE_CODE)
        keys[escaped_indices] = np.frombuffer(data, np.int64, len(escaped_indices))
        return keys


def _word_index(keys: np.ndarray, num_words: int) -> np.ndarray:
    return (keys >> 32 & 2**32 - 1) * num_words >> 32
