"""Tokenize text with a `tokenizers` file, caching words per worker to avoid re-encoding them."""

from __future__ import annotations

import os
import string
from collections.abc import Iterable, Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from tillhouse.llm.arrays import (
    binary_slices,
    bytes_and_offsets,
    hash_slices,
    lengths_to_offsets,
)

# In DataFrames, token ids are binary values of little-endian unsigned 32-bit integers.
ID_TYPE = np.dtype("<u4")

# Larger chunks deduplicate more words, but use about twenty times their size in memory.
ENCODING_CHUNK_BYTES = 2**20

_MAX_REMEMBERED_WORDS = 500_000
_MAX_CACHED_WORD_BYTES = 48

# Limit the batch size: `tokenizers` uses hundreds of bytes per token while encoding.
_WORDS_PER_CALL = 2_048

# The leading UTF-8 bytes of all characters that may count as whitespace.
_MAY_START_SPACE = np.isin(np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3])
_IS_LETTER = np.isin(np.arange(256), list(string.ascii_letters.encode()))
_PUNCTUATION = bytes(chr(byte) in string.punctuation for byte in range(256))

# A tokenizer that uses context across word boundaries encodes this differently word by word.
_PROBE_TEXT = "It's  of the\n\nNew York.\nin the 1 234 ,\n  x   é\t'll ΟΔΟΣ é ́ -\n- a, b-c_d I'm "


def get_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer in `folder`, which defaults to `$TOKENIZER_DIR`."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class Encoder:
    """Encodes texts to token ids inside Spark tasks, appending `end_id` to each text.

    No other special tokens are added, and special token strings in the input are treated as plain
    text. The tokenizer file only needs to exist on the driver.
    """

    def __init__(self, spark: SparkSession, file: str, end_id: int) -> None:
        tokenizer = Tokenizer.from_file(file)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self.end_id = end_id
        self.largest_id = max(end_id, *tokenizer.get_vocab().values())
        self._by_word = _encodes_words_separately(tokenizer)
        # Workers reuse broadcast values across tasks, so the word cache persists between tasks.
        self._worker_state = spark.sparkContext.broadcast((tokenizer, {}))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of token ids for all texts, and each text's offset into it."""
        data, text_offsets = bytes_and_offsets(texts)
        boundaries = (
            _find_word_boundaries(data, text_offsets)
            if self._by_word
            else np.unique(text_offsets)
        )
        words = binary_slices(data, boundaries).dictionary_encode()
        encoded = self._ids_of(words.dictionary)
        id_bytes, word_offsets = bytes_and_offsets(encoded.take(words.indices))
        offsets = (
            word_offsets[np.searchsorted(boundaries, text_offsets)] // ID_TYPE.itemsize
        )
        ids = np.insert(np.frombuffer(id_bytes, ID_TYPE), offsets[1:], self.end_id)
        return ids, offsets + np.arange(len(offsets))

    def _ids_of(self, words: pa.Array) -> pa.Array:
        tokenizer, state = self._worker_state.value
        cache = state.setdefault("words", _WordCache())
        cached_ids = cache.recall(words)
        misses = words.filter(cached_ids.is_null())
        ids = pa.array(
            _encode_each(tokenizer, misses.to_numpy(zero_copy_only=False)), words.type
        )
        cache.remember(misses, ids)
        return pc.replace_with_mask(cached_ids, cached_ids.is_null(), ids)


class _WordCache:
    """Caches token ids for the first words a worker sees, in flat arrays instead of Python objects.

    Words are looked up by hash and verified by their bytes, so a collision is only a cache miss.
    """

    def __init__(self) -> None:
        # Sentinel: an empty word stored under the maximum hash keeps every lookup in bounds.
        self._words = self._ids = pa.array([b""], pa.binary())
        self._hashes = np.array([2**63 - 1])
        self._places = np.zeros(1, np.int32)

    def recall(self, words: pa.Array) -> pa.Array:
        """Return the cached token ids for each word, or null on a cache miss."""
        indices = self._places[np.searchsorted(self._hashes, _hashes_of(words))]
        is_hit = pc.equal(self._words.take(indices), words)
        return pc.if_else(is_hit, self._ids.take(indices), None).cast(words.type)

    def remember(self, words: pa.Array, ids: pa.Array) -> None:
        """Cache new words that are within the length limit, until the cache is full."""
        cacheable = np.flatnonzero(
            pc.binary_length(words).to_numpy() <= _MAX_CACHED_WORD_BYTES
        )
        cacheable = cacheable[: _MAX_REMEMBERED_WORDS - len(self._words)]
        if not len(cacheable):
            return
        hashes, first_indices = np.unique(
            _hashes_of(words.take(cacheable)), return_index=True
        )
        insert_positions = np.searchsorted(self._hashes, hashes)
        self._hashes = np.insert(self._hashes, insert_positions, hashes)
        self._places = np.insert(
            self._places, insert_positions, len(self._words) + first_indices
        )
        self._words = pa.concat_arrays(
            [self._words, words.take(cacheable).cast(pa.binary())]
        )
        self._ids = pa.concat_arrays([self._ids, ids.take(cacheable).cast(pa.binary())])
        pa.default_memory_pool().release_unused()


def _hashes_of(words: pa.Array) -> np.ndarray:
    data, offsets = bytes_and_offsets(words)
    return hash_slices(data, offsets[:-1], offsets[1:])


def _encode_each(tokenizer: Tokenizer, segments: Iterable[bytes]) -> Iterator[bytes]:
    tokenizer.encode_special_tokens = True
    texts = (segment.decode(errors="replace") for segment in segments)
    while batch := list(islice(texts, _WORDS_PER_CALL)):
        encoding = tokenizer.encode(
            batch, is_pretokenized=True, add_special_tokens=False
        )
        lengths = np.bincount(
            np.array(encoding.word_ids, np.int64), minlength=len(batch)
        )
        offsets = lengths_to_offsets(lengths) * ID_TYPE.itemsize
        yield from binary_slices(np.array(encoding.ids, ID_TYPE), offsets).to_pylist()


def _find_word_boundaries(data: bytes, text_offsets: np.ndarray) -> np.ndarray:
    """Return the byte offsets where a pre-tokenizer is guaranteed to split.

    Boundaries fall between texts, before a space that precedes a word, on both sides of a newline
    that precedes a word, and between a letter and punctuation.
    """
    codes = np.frombuffer(data, np.uint8)
    is_boundary = np.zeros(len(codes) + 1, bool)
    is_boundary[text_offsets] = True
    separators = np.flatnonzero((codes[:-1] == ord(" ")) | (codes[:-1] == ord("\n")))
    separators = separators[
        ~_MAY_START_SPACE[codes[separators + 1]] & ~is_boundary[separators + 1]
    ]
    is_boundary[separators] = True
    is_boundary[separators[codes[separators] == ord("\n")] + 1] = True
    before_punctuation = np.flatnonzero(
        np.frombuffer(data.translate(_PUNCTUATION), bool)[1:]
    )
    is_boundary[before_punctuation[_IS_LETTER[codes[before_punctuation]]] + 1] = True
    return np.flatnonzero(is_boundary)


def _encodes_words_separately(tokenizer: Tokenizer) -> bool:
    probe = _PROBE_TEXT.encode()
    words = binary_slices(
        probe, _find_word_boundaries(probe, np.array([0, len(probe)]))
    ).to_pylist()
    return b"".join(_encode_each(tokenizer, words)) == next(
        _encode_each(tokenizer, [probe])
    )
