"""Read and write a tokenized corpus as Arrow stream files of fixed-length sequences.

A directory contains shards and a Parquet `manifest` that lists them in order. Within a shard, the
token ids of whole documents are concatenated and split into rows with this schema:

    input_ids       fixed-size list of uint16, or of uint32 for a larger vocabulary
    attention_mask  fixed-size list of bool, false for the padding at the end of a shard
    doc_ids         ids of the documents that start in the sequence
    doc_offsets     their start offsets within the sequence

Shards are uncompressed, so memory mapping gives zero-copy access to any sequence. Each task
attempt uses unique file names and Spark commits only the manifest, so a failed or retried task can
leave an orphan file but cannot corrupt the dataset.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from functools import lru_cache
from urllib.parse import quote, urlsplit
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.arrays import binary_slices, group_by_segment, lengths_to_offsets
from tillhouse.llm.texts import chunk_bounds, iter_chunks, select_id_and_text
from tillhouse.llm.tokenizer import ENCODING_CHUNK_BYTES, ID_TYPE, Encoder
from tillhouse.operators.ordering import with_running_sums
from tillhouse.runtime.filesystem import SUCCESS_MARKER_OPTIONS, exists, qualify_path
from tillhouse.runtime.scratch import materialize, scratch_scope
from tillhouse.runtime.session import shuffle_partitions

MANIFEST = "manifest"
SEQUENCES_PER_BATCH = 1024

_MAX_OPEN_SHARDS = 64

# Hadoop URI schemes mapped to their PyArrow equivalents.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


def write_token_files(
    documents: DataFrame,
    encoder: Encoder,
    folder: str,
    sequence_length: int = 2048,
    tokens_per_shard: int = 2**24,
) -> DataFrame:
    """Write the token ids of all documents in ascending `doc_id` order and return the manifest.

    Null or empty text encodes to just the end token, and a document never spans shards. Every row
    is written: null ids sort first, and rows with duplicate ids are ordered by text hash. An empty
    corpus produces an empty manifest. Other columns are ignored.

    Args:
        documents: The corpus.
        encoder: The tokenizer and its end-of-document token id.
        folder: A directory with no existing manifest, writable by both Spark and PyArrow.
        sequence_length: The number of tokens in each row of a shard.
        tokens_per_shard: Soft limit on shard size in tokens. A task holds one shard in memory.

    Returns:
        One row per shard with its `file`, its `documents`, `tokens` and `sequences` counts, and
        its corpus-wide `first_token` and `first_sequence` offsets.
    """
    spark = documents.sparkSession
    folder = qualify_path(spark, folder)
    if exists(spark, f"{folder}/{MANIFEST}"):
        raise FileExistsError(f"{folder} already holds token files")
    # Fail fast if PyArrow does not support the location, rather than after sorting the corpus.
    _resolve_filesystem(folder)

    def write_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc_ids, ids, lengths in _iter_shards(batches, encoder, tokens_per_shard):
            sequences = _build_sequence_table(doc_ids, ids, lengths, sequence_length)
            counts = {
                "documents": len(doc_ids),
                "tokens": len(ids),
                "sequences": len(sequences),
            }
            yield pa.RecordBatch.from_pylist(
                [{"file": _write_shard(sequences, folder), **counts}]
            )

    # The last two keys mitigate skew by letting rows with the same id span several partitions.
    sort_keys = ["doc_id", "text_hash", "origin"]
    shards = (
        select_id_and_text(documents)
        .withColumns(
            {"text_hash": F.xxhash64("text"), "origin": F.spark_partition_id()}
        )
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .mapInArrow(
            write_shards,
            "file string, documents bigint, tokens bigint, sequences bigint",
        )
        .withColumn("position", F.monotonically_increasing_id())
    )
    with scratch_scope():
        sum_columns = {"token_end": "tokens", "sequence_end": "sequences"}
        cumulative_df = with_running_sums(
            materialize(shards, "shards"), ["position"], sum_columns
        )
        manifest = cumulative_df.selectExpr(
            "* EXCEPT (position, token_end, sequence_end)",
            "token_end - tokens AS first_token",
            "sequence_end - sequences AS first_sequence",
        )
        manifest.write.options(**SUCCESS_MARKER_OPTIONS).parquet(f"{folder}/{MANIFEST}")
    return spark.read.parquet(f"{folder}/{MANIFEST}")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return each stored document's `doc_id`, corpus-wide token offset `start` and binary `ids`."""
    folder = qualify_path(spark, folder)

    def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard in batch.to_pylist():
                sequences = open_shard(folder, shard["file"], shard["sequences"])
                yield from _iter_shard_documents(sequences, shard["first_token"])

    shards = spark.read.parquet(f"{folder}/{MANIFEST}").select(
        "file", "sequences", "first_token"
    )
    repartitioned_df = shards.repartition(shuffle_partitions(spark), "file")
    return repartitioned_df.mapInArrow(
        read_shards, "doc_id bigint, start bigint, ids binary"
    )


def open_shard(folder: str, file: str, sequences: int) -> pa.Table:
    """Return a shard's sequences. Local files are memory-mapped.

    A stream truncated at a batch boundary still looks valid, so its row count is checked against
    `sequences`, the count recorded in the manifest.
    """
    file_system, path = _resolve_filesystem(folder)
    with file_system.open_input_file(f"{path}/{file}") as source:
        shard = pa.ipc.open_stream(source).read_all()
    if len(shard) != sequences:
        raise OSError(
            f"{folder}/{file} holds {len(shard)} of its {sequences} sequences"
        )
    return shard


class TokenSequences:
    """Random access to stored sequences for a training data loader. Requires no Spark session."""

    def __init__(self, folder: str) -> None:
        file_system, path = _resolve_filesystem(folder)
        manifest = pq.read_table(f"{path}/{MANIFEST}", filesystem=file_system)
        manifest = manifest.sort_by("first_sequence")
        self._folder = folder
        self._files = manifest["file"].to_pylist()
        self._offsets = lengths_to_offsets(manifest["sequences"].to_numpy())
        self._open = lru_cache(maxsize=_MAX_OPEN_SHARDS)(open_shard)

    def __len__(self) -> int:
        return int(self._offsets[-1])

    def __getitem__(self, index: int) -> tuple[np.ndarray, pa.BooleanArray]:
        """Return a sequence's token ids and attention mask as zero-copy views of its shard."""
        index = range(len(self))[index]
        shard_index = np.searchsorted(self._offsets, index, side="right") - 1
        start, end = self._offsets[shard_index : shard_index + 2].tolist()
        table = self._open(self._folder, self._files[shard_index], end - start)
        row = index - start
        return (
            table["input_ids"][row].values.to_numpy(),
            table["attention_mask"][row].values,
        )


def _iter_shards(
    batches: Iterable[pa.RecordBatch], encoder: Encoder, tokens_per_shard: int
) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """Yield the document ids, token ids and document lengths for each shard."""
    storage_dtype = np.uint16 if encoder.largest_id < 2**16 else np.uint32
    doc_ids, ids, lengths = [], [], []
    for chunk in iter_chunks(batches, min(ENCODING_CHUNK_BYTES, tokens_per_shard)):
        encoded, offsets = encoder.encode(chunk["text"])
        # Copy the document ids so the batch can be freed: they share a buffer with its texts.
        doc_ids.append(pa.concat_arrays([chunk["doc_id"]]))
        ids.append(encoded.astype(storage_dtype))
        lengths.append(np.diff(offsets))
        if sum(map(len, ids)) >= tokens_per_shard:
            yield pa.concat_arrays(doc_ids), np.concatenate(ids), np.concatenate(
                lengths
            )
            doc_ids, ids, lengths = [], [], []
    if ids:
        yield pa.concat_arrays(doc_ids), np.concatenate(ids), np.concatenate(lengths)


def _build_sequence_table(
    doc_ids: pa.Array, ids: np.ndarray, lengths: np.ndarray, sequence_length: int
) -> pa.Table:
    padding = (0, -len(ids) % sequence_length)
    num_rows = (len(ids) + sequence_length - 1) // sequence_length
    doc_rows, doc_offsets = np.divmod(lengths_to_offsets(lengths)[:-1], sequence_length)
    mask = np.pad(np.ones(len(ids), bool), padding)
    return pa.table(
        {
            "input_ids": pa.FixedSizeListArray.from_arrays(
                np.pad(ids, padding), sequence_length
            ),
            "attention_mask": pa.FixedSizeListArray.from_arrays(mask, sequence_length),
            "doc_ids": group_by_segment(doc_ids, doc_rows, num_rows),
            "doc_offsets": group_by_segment(
                doc_offsets.astype(np.int32), doc_rows, num_rows
            ),
        }
    )


def _write_shard(sequences: pa.Table, folder: str) -> str:
    file_system, path = _resolve_filesystem(folder)
    file = f"shard-{uuid4().hex}.arrows"
    file_system.create_dir(path)
    with (
        file_system.open_output_stream(f"{path}/{file}") as sink,
        pa.ipc.new_stream(sink, sequences.schema) as writer,
    ):
        writer.write_table(sequences, SEQUENCES_PER_BATCH)
    return file


def _iter_shard_documents(
    shard: pa.Table, shard_offset: int
) -> Iterator[pa.RecordBatch]:
    columns = {name: shard[name].combine_chunks() for name in shard.column_names}
    ids = columns["input_ids"].flatten().to_numpy()
    doc_offsets = columns["doc_offsets"]
    row_starts = (
        doc_offsets.value_parent_indices().to_numpy()
        * columns["input_ids"].type.list_size
    )
    num_tokens = columns["attention_mask"].flatten().true_count
    offsets = np.append(row_starts + doc_offsets.flatten().to_numpy(), num_tokens)
    doc_ids = columns["doc_ids"].flatten()
    for doc_slice in chunk_bounds(binary_slices(ids, offsets * ids.itemsize)):
        bounds = offsets[doc_slice.start : doc_slice.stop + 1]
        upcast_ids = ids[bounds[0] : bounds[-1]].astype(ID_TYPE)
        id_bytes = binary_slices(upcast_ids, (bounds - bounds[0]) * ID_TYPE.itemsize)
        arrays = [
            doc_ids[doc_slice],
            shard_offset + bounds[:-1],
            id_bytes.cast(pa.binary()),
        ]
        yield pa.record_batch(arrays, ["doc_id", "start", "ids"])


def _resolve_filesystem(folder: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop-style location (unescaped, host optional) to a PyArrow filesystem and path."""
    scheme = urlsplit(folder).scheme
    if scheme in ("", "file"):
        return LocalFileSystem(use_mmap=True), os.path.abspath(
            folder.removeprefix("file:")
        )
    escaped_suffix = quote(folder[len(scheme) :], safe="/:@")
    return FileSystem.from_uri(_ARROW_SCHEMES.get(scheme, scheme) + escaped_suffix)
