"""Pack documents into training sequences using bounded-space best-fit bin packing.

Each task keeps a fixed number of windows open. A segment goes into the fullest window it fits in;
if it fits in none, the fullest window is emitted and replaced with a new one (Csirik and Johnson,
"Bounded space on-line bin packing: best is better than first", 2001). Only the windows still open
when a task ends are shuffled, to be merged with those of other tasks.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import deque
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field, replace
from itertools import islice, pairwise
from operator import attrgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.texts import iter_chunks, select_id_and_text
from tillhouse.llm.tokenizer import ENCODING_CHUNK_BYTES, ID_TYPE, Encoder
from tillhouse.runtime.scratch import materialize

# The open windows of this many tasks are merged together, which bounds the merging task's memory.
TASKS_PER_MERGE = 16

_WINDOWS_PER_BATCH = 512
_ID_BYTES = ID_TYPE.itemsize
_SEGMENTS_SQL_TYPE = (
    "array<struct<doc_id: bigint, start: bigint, doc_tokens: bigint, ids: binary>>"
)
_SEGMENTS_ARROW_TYPE = pa.list_(
    pa.struct(
        {
            "doc_id": pa.int64(),
            "start": pa.int64(),
            "doc_tokens": pa.int64(),
            "ids": pa.binary(),
        }
    )
)
_get_remaining_capacity = attrgetter("room")


@dataclass
class Segment:
    """A slice of token ids at offset `start` in a document of `doc_tokens` total tokens."""

    doc_id: int | None
    start: int
    doc_tokens: int
    ids: bytes

    def __len__(self) -> int:
        return len(self.ids) // _ID_BYTES

    def part(self, start: int, end: int) -> Segment:
        """Return this segment's tokens in the range `[start, end)` as a new segment."""
        ids = self.ids[start * _ID_BYTES : end * _ID_BYTES]
        return replace(self, start=self.start + start, ids=ids)


@dataclass
class PackingWindow:
    """A sequence being packed, where `room` is the remaining capacity in tokens."""

    room: int
    pieces: list[Segment] = field(default_factory=list)
    left_over: bool = False

    def add(self, segment: Segment) -> None:
        """Append a segment and reduce the remaining capacity."""
        self.pieces.append(segment)
        self.room -= len(segment)


def pack_documents(
    documents: DataFrame, encoder: Encoder, length: int = 1024, open_windows: int = 256
) -> DataFrame:
    """Tokenize documents and pack them into sequences of at most `length` tokens.

    Documents of any size are split at multiples of `length`, and elsewhere only to fill leftover
    windows. A null or empty text encodes to just the end-of-document token. Every row is packed,
    even if its id is null or duplicated. An empty corpus produces no sequences, and other columns
    are ignored. Ties between equally full windows are broken in FIFO order.

    Returns:
        One row per sequence, with a unique `sequence_id` and its ordered `pieces`, which have the
        fields of `Segment`.
    """
    if length < 1 or open_windows < 1:
        raise ValueError("length and open_windows must be positive")

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        windows = pack_best_fit(
            _iter_segments(batches, encoder, length), length, open_windows
        )
        while window_batch := list(islice(windows, _WINDOWS_PER_BATCH)):
            is_leftover = [window.left_over for window in window_batch]
            yield pa.record_batch(
                {"pieces": _segments_to_arrow(window_batch), "left_over": is_leftover}
            )

    def merge_group(group: pa.Table) -> pa.Table:
        group = group.sort_by("sequence_id")
        segment_lists = (
            [Segment(**segment) for segment in row]
            for row in group["pieces"].to_pylist()
        )
        merged = merge_leftovers(
            PackingWindow(length - sum(map(len, segments)), segments)
            for segments in segment_lists
        )
        sequence_ids = group["sequence_id"][: len(merged)]
        return pa.table(
            {"sequence_id": sequence_ids, "pieces": _segments_to_arrow(merged)}
        )

    packed = select_id_and_text(documents).mapInArrow(
        pack_partition, f"pieces {_SEGMENTS_SQL_TYPE}, left_over boolean"
    )
    id_columns = {
        "sequence_id": F.monotonically_increasing_id(),
        "task": F.spark_partition_id(),
    }
    # The result is read twice and packing depends on input order, so it must not be recomputed.
    materialized = materialize(packed.withColumns(id_columns), "windows")
    merged = (
        materialized.filter("left_over")
        .withColumn("merge", F.floor(F.col("task") / TASKS_PER_MERGE))
        .groupBy("merge")
        .applyInArrow(merge_group, f"sequence_id bigint, pieces {_SEGMENTS_SQL_TYPE}")
    )
    return materialized.filter("NOT left_over").select(merged.columns).union(merged)


def explode_segments(sequences: DataFrame) -> DataFrame:
    """Return one row per segment, with its `length`, `sequence_id` and `offset` in the sequence."""
    lengths = F.transform(
        "pieces", lambda segment: (F.length(segment.ids) / _ID_BYTES).cast("bigint")
    )
    offsets = F.aggregate(
        "lengths",
        F.array(F.lit(0).cast("bigint")),
        lambda acc, length: F.array_append(acc, F.element_at(acc, -1) + length),
    )
    return (
        sequences.withColumn("lengths", lengths)
        .withColumn("offsets", offsets)
        .select(
            "sequence_id",
            "lengths",
            "offsets",
            F.posexplode("pieces").alias("at", "piece"),
        )
        .selectExpr(
            "piece.*", "lengths[at] AS length", "sequence_id", "offsets[at] AS offset"
        )
    )


def pad_sequences(
    sequences: DataFrame, length: int = 1024, pad_id: int = 0
) -> DataFrame:
    """Return the `sequence_id`, binary `input_ids` and `segment_lengths` of each sequence.

    A sequence is padded to `length`, unless its own length is a power of two.
    """
    concatenated = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    padding = F.lit(pad_id.to_bytes(_ID_BYTES, "little"))
    padded = F.when(F.bit_count(F.length("ids")) == 1, F.col("ids")).otherwise(
        F.rpad("ids", length * _ID_BYTES, padding)
    )
    segment_lengths = F.transform(
        "pieces.ids", lambda ids: (F.length(ids) / _ID_BYTES).cast("int")
    )
    return sequences.withColumn("ids", concatenated).select(
        "sequence_id",
        padded.alias("input_ids"),
        segment_lengths.alias("segment_lengths"),
    )


def pack_best_fit(
    segments: Iterable[Segment], length: int, open_windows: int
) -> Iterator[PackingWindow]:
    """Yield windows as they are closed, then those still open, flagged as `left_over`."""
    pending: list[PackingWindow] = []
    for segment in segments:
        best_fit_index = bisect_left(pending, len(segment), key=_get_remaining_capacity)
        window = (
            pending.pop(best_fit_index)
            if best_fit_index < len(pending)
            else PackingWindow(length)
        )
        window.add(segment)
        if not window.room:
            yield window
            continue
        if len(pending) == open_windows:
            yield pending.pop(0)
        insort(pending, window, key=_get_remaining_capacity)
    yield from (replace(window, left_over=True) for window in pending)


def merge_leftovers(windows: Iterable[PackingWindow]) -> list[PackingWindow]:
    """Move tokens from the emptiest windows to the fullest until at most one is partly filled."""
    pending = deque(sorted(windows, key=_get_remaining_capacity))
    full = []
    while len(pending) > 1:
        target, source = pending[0], pending[-1]
        segment = source.pieces.pop()
        overflow = max(len(segment) - target.room, 0)
        target.add(segment.part(overflow, len(segment)))
        source.room += len(segment)
        if overflow:
            source.add(segment.part(0, overflow))
        if not source.pieces:
            pending.pop()
        if not target.room:
            full.append(pending.popleft())
    return [*full, *pending]


def _iter_segments(
    batches: Iterable[pa.RecordBatch], encoder: Encoder, length: int
) -> Iterator[Segment]:
    for chunk in iter_chunks(batches, ENCODING_CHUNK_BYTES):
        ids, offsets = encoder.encode(chunk["text"])
        for doc_id, (doc_start, doc_end) in zip(
            chunk["doc_id"].to_pylist(), pairwise(offsets.tolist())
        ):
            tokens = ids[doc_start:doc_end]
            for start in range(0, len(tokens), length):
                yield Segment(
                    doc_id, start, len(tokens), tokens[start : start + length].tobytes()
                )


def _segments_to_arrow(windows: Iterable[PackingWindow]) -> pa.Array:
    return pa.array(
        [[vars(segment) for segment in window.pieces] for window in windows],
        _SEGMENTS_ARROW_TYPE,
    )
