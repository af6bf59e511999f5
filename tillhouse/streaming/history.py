"""Micro-batch history, read from a few compacted sorted runs instead of every batch directory.

Compaction is tiered: eight batches are merged into a run, eight runs into a larger run, and so on.
Read and write amplification therefore grow logarithmically with the number of batches. Runs are
copies stored with the checkpoint. The original batch directories are left unchanged, so downstream
streaming readers see no duplicates.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from tillhouse.operators.frames import union_all
from tillhouse.schema.table import Table
from tillhouse.sources.lake import Lake

PARTS_PER_RUN = 8


@dataclass(frozen=True)
class BatchHistory:
    """Reads a stream's earlier output from the `batches` lake, compacting it into `runs`."""

    batches: Lake
    runs: Lake

    def before(self, table: Table, batch_id: int) -> DataFrame:
        """Return rows written by earlier micro-batches, ignoring any failed attempt at this one."""
        if batch_id == 0:
            return self.batches.no_rows(table)
        return union_all(
            self._run(table, first, size) for first, size in _iter_run_spans(batch_id)
        )

    def _run(self, table: Table, first: int, size: int) -> DataFrame:
        """Read `size` batches starting at batch ID `first`, compacting them if needed."""
        if size == 1:
            return self.batches.read_batch(table, first)
        # Reuse the slot of a run already compacted into a larger one to bound storage usage.
        run_table = replace(
            table, name=f"{table.name}_{size}_{first // size % PARTS_PER_RUN}"
        )
        if self.runs.origin(run_table) != str(first):
            step = size // PARTS_PER_RUN
            part_dfs = (
                self._run(table, start, step)
                for start in range(first, first + size, step)
            )
            self.runs.replace(run_table, union_all(part_dfs))
            self.runs.note_origin(run_table, str(first))
        return self.runs.read(run_table)


def _iter_run_spans(num_batches: int) -> Iterator[tuple[int, int]]:
    """Yield (first batch ID, size) for the fewest runs that cover `num_batches` batches."""
    first = 0
    while first < num_batches:
        size = 1
        while first + size * PARTS_PER_RUN <= num_batches:
            size *= PARTS_PER_RUN
        yield first, size
        first += size
