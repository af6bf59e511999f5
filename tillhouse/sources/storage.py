"""Storage interfaces and load helpers for the full-refresh jobs."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import partial
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators.frames import create_literal_df
from tillhouse.runtime.session import run_concurrently
from tillhouse.schema.table import Table, group_by_load_order

log = logging.getLogger(__name__)

LOAD_AUDIT = Table("load_audit", {"table_name": "string", "row_count": "bigint"})


class Source(Protocol):
    """A set of tables that reports can be built from."""

    spark: SparkSession

    def extract(self, table: Table, columns: Sequence[str] = ("*",)) -> DataFrame:
        """Select expressions from the table, returning a DataFrame that is cheap to rescan."""


class Storage(Source, Protocol):
    """A `Source` whose tables can also be overwritten, such as a `Lake` or a `Database`."""

    url: str

    def read(self, table: Table) -> DataFrame:
        """Read the table with its declared schema."""

    def replace_all(self, table_dfs: Mapping[Table, DataFrame]) -> dict[Table, int]:
        """Create or replace the tables in dependency order, and return their row counts."""


def load_in_dependency_order(
    spark: SparkSession, tables: Iterable[Table], load_table: Callable[[Table], int]
) -> dict[Table, int]:
    """Load each table after the tables it references, running independent loads concurrently."""
    row_counts = {}
    for group in group_by_load_order(tables):
        loads = [partial(load_table, table) for table in group]
        row_counts.update(zip(group, run_concurrently(spark, loads)))
        for table in group:
            log.info("loaded %d rows into %s", row_counts[table], table.name)
    return row_counts


def build_row_count_report(
    spark: SparkSession, row_counts: Mapping[Table, int]
) -> DataFrame:
    """Convert the row counts from `replace_all` to a DataFrame with the `LOAD_AUDIT` schema."""
    rows = ((table.name, count) for table, count in row_counts.items())
    return create_literal_df(spark, rows, **LOAD_AUDIT.columns)
