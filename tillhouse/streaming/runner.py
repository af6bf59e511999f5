"""Helpers for starting streaming queries whose micro-batches update lake tables."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillhouse.runtime import filesystem
from tillhouse.runtime.scratch import scratch_scope
from tillhouse.schema.table import Table
from tillhouse.sources.lake import Lake

ProcessBatch = Callable[[DataFrame, int], None]


class SourceReplacedError(RuntimeError):
    """Raised when a stream's source table is replaced, since its rows would be double-counted."""


def start(
    stream_df: DataFrame,
    process_batch: ProcessBatch,
    target: Lake,
    checkpoint_name: str,
    every: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a `foreachBatch` query on `stream_df`, resuming from its checkpoint in `target`.

    Spark retries an interrupted batch with the same ID and rows, so `process_batch` must be
    idempotent. `every` is a trigger interval such as `1 minute`; if omitted, the query processes
    all available input and then stops.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        stream_df.writeStream.foreachBatch(scratch_scope()(process_batch))
        .outputMode(output_mode)
        .option("checkpointLocation", _checkpoint_path(target, checkpoint_name))
        .trigger(**trigger)
        .start()
    )


def get_state_lake(target: Lake, checkpoint_name: str) -> Lake:
    """Return a lake for a stream's private state, which shares its checkpoint's lifetime."""
    return Lake(target.spark, f"{_checkpoint_path(target, checkpoint_name)}/tables")


def get_initial_generation(
    source: Lake, table: Table, target: Lake, checkpoint_name: str
) -> str:
    """Return the generation that `table` had when the stream first read rows from it."""
    checkpoint = _checkpoint_path(target, checkpoint_name)
    if not any(filesystem.glob_paths(target.spark, checkpoint, "offsets/*")):
        filesystem.write_marker(
            target.spark, f"{checkpoint}/generation", source.generation(table)
        )
    return filesystem.read_marker(target.spark, f"{checkpoint}/generation")


def with_generation_check(
    process_batch: ProcessBatch, source: Lake, table: Table, expected_generation: str
) -> ProcessBatch:
    """Wrap `process_batch` to fail before writing if the generation of `table` has changed."""

    def check_and_process(batch_df: DataFrame, batch_id: int) -> None:
        if source.generation(table) != expected_generation:
            raise SourceReplacedError(
                f"{source.path(table)} was replaced while a stream followed it"
            )
        process_batch(batch_df, batch_id)

    return check_and_process


def _checkpoint_path(target: Lake, checkpoint_name: str) -> str:
    return f"{target.root}/_checkpoints/{checkpoint_name}"
