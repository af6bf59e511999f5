"""Flat array representations of texts and words, so tasks avoid per-word Python loops."""

from __future__ import annotations

import string
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.arrays import (
    binary_slices,
    bytes_and_offsets,
    hash_slices,
    offsets_to_segment_ids,
)

# Target amount of text that a task processes at a time. A longer text is never split.
CHUNK_BYTES = 2**19

# Spark's default limit lets text batches grow to tens of megabytes, and each task holds several
# off-heap copies. This lower limit is applied unless the session sets its own.
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 2**22

# Lookup tables that flag word bytes. NOT_SPACE excludes ASCII whitespace; ALPHANUMERIC also
# excludes ASCII control characters and punctuation.
NOT_SPACE = bytes(chr(byte) not in string.whitespace for byte in range(256))
ALPHANUMERIC = bytes(byte > 127 or chr(byte).isalnum() for byte in range(256))


class WordBatch:
    """A batch of texts split into words.

    Attributes:
        data: The UTF-8 texts, each followed by a newline, with A-Z optionally lowercased.
        text_offsets: The byte offset of each text in `data`.
        starts, ends: The start and end byte offsets of each word in `data`.
        offsets: The index of each text's first word.
        counts: The number of words in each text.
        hashes: A 64-bit hash of each word.
    """

    def __init__(
        self, texts: pa.Array, word_bytes: bytes = NOT_SPACE, lower: bool = True
    ) -> None:
        empty = pa.scalar(b"", texts.type)
        newline = pa.scalar(b"\n", texts.type)
        data, self.text_offsets = bytes_and_offsets(
            pc.binary_join_element_wise(texts, empty, newline)
        )
        self.data = data.lower() if lower else data
        is_word_byte = np.frombuffer(data.translate(word_bytes), bool)
        self._edges = np.flatnonzero(np.diff(is_word_byte, prepend=False))
        self.starts, self.ends = self._edges[::2].copy(), self._edges[1::2].copy()
        self.offsets = np.searchsorted(self.starts, self.text_offsets)
        self.counts = np.diff(self.offsets)
        self.hashes = hash_slices(self.data, self.starts, self.ends)

    def owners(self) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return offsets_to_segment_ids(self.offsets)

    def spellings(self, indices: np.ndarray) -> pa.Array:
        """Return the bytes of the words at the given indices."""
        words_and_separators = binary_slices(self.data, self._edges)
        return words_and_separators.take(2 * indices)


def text_bytes() -> Column:
    """Return `text` as binary with nulls as empty, and set the Arrow batch size limit if unset."""
    conf = SparkSession.active().conf
    if conf.get(BATCH_BYTES_SETTING, None) is None:
        conf.set(BATCH_BYTES_SETTING, str(BATCH_BYTES))
    return (
        F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary").alias("text")
    )


def chunk_bounds(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Return slices that split a batch at text boundaries into chunks of about `chunk_bytes`."""
    end_offsets = np.cumsum(pc.binary_length(texts).to_numpy() + 1, dtype=np.int64)
    boundaries = np.flatnonzero(np.diff(end_offsets // chunk_bytes)) + 1
    return (
        slice(start, end)
        for start, end in pairwise([0, *boundaries.tolist(), len(texts)])
    )


def iter_chunks(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches with a `text` column into chunks of about `chunk_bytes`."""
    for batch in batches:
        yield from (
            batch[bounds] for bounds in chunk_bounds(batch["text"], chunk_bytes)
        )


def apply_text_udf(func: Callable[[pa.Array], pa.Array], return_type: str) -> Column:
    """Apply `func` to chunks of `text` as an Arrow UDF. It must return one value per text."""

    def apply_in_chunks(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([func(texts[bounds]) for bounds in chunk_bounds(texts)])

    return F.arrow_udf(apply_in_chunks, return_type)(text_bytes())


def select_id_and_text(documents: DataFrame) -> DataFrame:
    """Select `doc_id` as bigint and `text` as binary."""
    return documents.select(
        F.col("doc_id").cast("bigint").alias("doc_id"), text_bytes()
    )
