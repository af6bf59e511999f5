"""Hashing and ragged-array helpers for the NumPy code that runs inside tasks."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

# SplitMix64 finalizer multipliers, and the SplitMix64 increment as a signed integer.
_MIX_FIRST = np.uint64(0xBF58476D1CE4E5B9)
_MIX_SECOND = np.uint64(0x94D049BB133111EB)
_GOLDEN_RATIO_64 = np.int64(0x9E3779B97F4A7C15 - 2**64)

_LOW_BYTE_MASKS = np.array(
    [2 ** (8 * count) - 1 for count in range(9)], np.uint64
).view(np.int64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to 64-bit integers."""
    bits = values.view(np.uint64)
    bits = (bits ^ (bits >> np.uint64(30))) * _MIX_FIRST
    bits ^= bits >> np.uint64(27)
    bits *= _MIX_SECOND
    bits ^= bits >> np.uint64(31)
    return bits.view(np.int64)


def hash_combine(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Hash ordered pairs of integers to 64 bits."""
    return mix64(first.astype(np.int64, copy=False) * _GOLDEN_RATIO_64 + second)


def hash_slices(
    data: bytes, starts: np.ndarray, ends: np.ndarray, seed: int = 0
) -> np.ndarray:
    """Hash each arbitrary-length slice `data[start:end]` to 64 bits, in 8-byte blocks."""
    lengths = (ends - starts).astype(np.int64, copy=False)
    block_counts = np.maximum((lengths + 7) >> 3, 1)
    block_offsets = lengths_to_offsets(block_counts)
    byte_offsets = np.repeat(starts - 8 * block_offsets[:-1], block_counts) + np.arange(
        0, 8 * block_offsets[-1], 8
    )
    remaining_bytes = np.repeat(ends, block_counts) - byte_offsets
    unaligned_view = np.ndarray(len(data) + 1, "<i8", data + bytes(8), strides=(1,))
    blocks = (
        unaligned_view[byte_offsets] & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
    )
    blocks ^= (remaining_bytes + 1) * (mix64(np.array([seed + 1], np.int64)) | 1)
    return segment_sums(mix64(blocks), block_offsets)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum integers or booleans within each segment defined by `offsets`. Empty segments give 0."""
    return np.diff(lengths_to_offsets(values)[offsets])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment ID of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + length)` for all pairs."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def group_by_segment(
    values: np.ndarray | pa.Array, segment_ids: np.ndarray, num_segments: int
) -> pa.ListArray:
    """Group values into one list per segment. Values must already be sorted by segment ID."""
    offsets = lengths_to_offsets(np.bincount(segment_ids, minlength=num_segments))
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def binary_slices(data: bytes | np.ndarray, offsets: np.ndarray) -> pa.LargeBinaryArray:
    """Return a zero-copy Arrow view of the byte slices between consecutive offsets."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def bytes_and_offsets(values: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return string or binary values as a contiguous byte buffer and their offsets into it."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return data[offsets[0] : offsets[-1]].to_pybytes(), offsets - offsets[0]


def make_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Build a struct array from equal-length field arrays."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
