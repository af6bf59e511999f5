"""Parquet table storage under a single root directory.

A table is written either by batch jobs, which write files to the table directory, or by a single
streaming query, which adds one subdirectory per micro-batch. Mixing the two layouts would cause
reads to miss data, so neither kind of writer may append to a table owned by the other.
"""

from __future__ import annotations

from collections.abc import Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from tillhouse.operators.frames import union_all, fill_missing_labels
from tillhouse.runtime import filesystem
from tillhouse.runtime.scratch import create_scratch_folder
from tillhouse.runtime.session import run_concurrently
from tillhouse.schema.table import Table
from tillhouse.sources.storage import load_in_dependency_order

BATCH_COLUMN = "batch_id"

BATCH_BYTES_SETTING = "spark.tillhouse.stream.maxBytesPerBatch"
DEFAULT_BATCH_BYTES = 256 * 2**30


def create_file_stream_reader(spark: SparkSession) -> DataStreamReader:
    """Return a stream reader that caps micro-batch size to limit reprocessing after a failure."""
    batch_bytes = spark.conf.get(BATCH_BYTES_SETTING, str(DEFAULT_BATCH_BYTES))
    return spark.readStream.option("maxBytesPerTrigger", batch_bytes)


@dataclass(frozen=True)
class Lake:
    """A root directory that stores each table as a `<name>.parquet` file or directory."""

    spark: SparkSession
    root: str

    @classmethod
    def at(cls, spark: SparkSession, root: str | None = None) -> Lake:
        """Return the lake at `root`, defaulting to a new scratch lake for trial runs."""
        return cls(spark, root or create_scratch_folder(spark, "lake"))

    @property
    def url(self) -> str:
        """The fully qualified URL of the root directory."""
        return filesystem.qualify_path(self.spark, self.root)

    def path(self, table: Table) -> str:
        """Return the table's path."""
        return f"{self.root}/{table.lake_name}.parquet"

    def has(self, table: Table) -> bool:
        """Return whether the table exists."""
        return filesystem.exists(self.spark, self.path(table))

    def read(self, table: Table) -> DataFrame:
        """Read the table with its declared schema."""
        df = self.spark.read.schema(table.schema).parquet(self.path(table))
        return df.selectExpr(*table.columns)

    def extract(self, table: Table, columns: Sequence[str] = ("*",)) -> DataFrame:
        """Select expressions from the table. Parquet can be rescanned without materializing it."""
        return self.read(table).selectExpr(*columns)

    def read_or_empty(self, table: Table) -> DataFrame:
        """Read the table, or return an empty DataFrame if it does not exist yet."""
        return self.read(table) if self.has(table) else self.no_rows(table)

    def read_stream(self, table: Table) -> DataFrame:
        """Read the table as a stream that picks up files as they are added."""
        reader = create_file_stream_reader(self.spark).schema(table.schema)
        # The streaming file source rejects a single-file path but accepts a glob that matches one.
        pattern = self.path(table).removesuffix(".parquet") + "[.]parquet"
        return reader.parquet(pattern, recursiveFileLookup=True)

    def row_counts(self, tables: Iterable[Table]) -> DataFrame:
        """Return `table_name` and `row_count` for each table, reading only Parquet footers."""
        labelled_dfs = {
            table.name: self.read(table).selectExpr(f"'{table.name}' AS table_name")
            for table in tables
        }
        counts_df = union_all(labelled_dfs.values()).groupBy("table_name").count()
        counts_df = counts_df.withColumnRenamed("count", "row_count")
        return fill_missing_labels(counts_df, "table_name", labelled_dfs)

    def generation(self, table: Table) -> str:
        """Return the table's generation ID, which changes on a full overwrite but not on append."""
        return filesystem.read_marker(self.spark, f"{self.path(table)}/_GENERATION")

    def origin(self, table: Table) -> str:
        """Return the source version recorded by `note_origin` since the last `replace`, if any."""
        return filesystem.read_marker(self.spark, f"{self.path(table)}/_ORIGIN")

    def note_origin(self, table: Table, origin: str) -> None:
        """Record the source version that the table was built from."""
        filesystem.write_marker(self.spark, f"{self.path(table)}/_ORIGIN", origin)

    def replace(self, table: Table, df: DataFrame) -> int:
        """Create or replace the table, and return the number of rows written.

        If the table has an order key, its files hold disjoint key ranges to enable data skipping.
        """
        observation = Observation()
        df = _arrange_for_write(table, df, whole=True).observe(
            observation, F.count("*").alias("rows")
        )
        _write_parquet(
            table, df, self.path(table), "overwrite", partitionOverwriteMode="static"
        )
        filesystem.write_marker(
            self.spark, f"{self.path(table)}/_GENERATION", uuid4().hex
        )
        return observation.get["rows"]

    def replace_all(self, table_dfs: Mapping[Table, DataFrame]) -> dict[Table, int]:
        """Create or replace the tables in dependency order, and return their row counts."""
        return load_in_dependency_order(
            self.spark, table_dfs, lambda table: self.replace(table, table_dfs[table])
        )

    def create_once(self, table: Table, df: DataFrame) -> None:
        """Write the table unless a previous write has completed.

        Completion is tracked in a separate marker, because some committers delete Spark's
        `_SUCCESS` marker during later writes.
        """
        self._refuse_if_streamed(table)
        marker = f"{self.path(table)}/_CREATED"
        if not filesystem.exists(self.spark, marker):
            if not filesystem.is_complete(self.spark, self.path(table)):
                self.replace(table, df)
            filesystem.touch(self.spark, marker)

    def clear(self, table: Table) -> None:
        """Truncate the table."""
        self.replace(table, self.no_rows(table))

    def append(self, table: Table, df: DataFrame) -> None:
        """Append rows to the table, creating it if it does not exist."""
        self._refuse_if_streamed(table)
        _write_parquet(table, _arrange_for_write(table, df), self.path(table), "append")

    def replace_partitions(
        self, table: Table, df: DataFrame, partitions: Collection
    ) -> None:
        """Overwrite only the given partitions with the matching rows of `df`.

        Listed partitions with no rows in `df` are truncated explicitly, because Spark's dynamic
        partition overwrite would leave them unchanged.
        """
        column = table.partition_column
        observation = Observation()
        df = _arrange_for_write(table, df.filter(F.col(column).isin(list(partitions))))
        df = df.observe(observation, F.collect_set(column).alias("partitions"))
        _write_parquet(
            table, df, self.path(table), "overwrite", partitionOverwriteMode="dynamic"
        )
        for empty_partition in set(partitions) - set(observation.get["partitions"]):
            self.no_rows(table).drop(column).write.parquet(
                f"{self.path(table)}/{column}={empty_partition}", mode="overwrite"
            )

    def has_batch(self, table: Table, batch_id: int) -> bool:
        """Return whether a micro-batch has been fully written to the table."""
        return filesystem.is_complete(self.spark, self._batch_path(table, batch_id))

    def write_batch(self, table: Table, df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch to the table, overwriting any earlier write of the same batch."""
        if filesystem.is_complete(self.spark, self.path(table)):
            raise ValueError(
                f"{self.path(table)} belongs to a batch job; stream to another lake"
            )
        _write_parquet(
            table,
            _arrange_for_write(table, df),
            self._batch_path(table, batch_id),
            "overwrite",
        )

    def write_batches(
        self, table_dfs: Mapping[Table, DataFrame], batch_id: int
    ) -> None:
        """Write one micro-batch to several independent tables concurrently."""
        writes = [
            partial(self.write_batch, table, table_dfs[table], batch_id)
            for table in table_dfs
        ]
        run_concurrently(self.spark, writes)

    def complete_batches(
        self, table_dfs: Mapping[Table, DataFrame], batch_id: int
    ) -> None:
        """Like `write_batches`, but skip tables where an earlier attempt committed the batch.

        A downstream streaming reader would treat rewritten files as new rows.
        """
        pending_tables = (
            table for table in table_dfs if not self.has_batch(table, batch_id)
        )
        self.write_batches(
            {table: table_dfs[table] for table in pending_tables}, batch_id
        )

    def read_batch(self, table: Table, batch_id: int) -> DataFrame:
        """Read the rows written by one micro-batch."""
        return self.spark.read.schema(table.schema).parquet(
            self._batch_path(table, batch_id)
        )

    def no_rows(self, table: Table) -> DataFrame:
        """Return an empty DataFrame with the table's schema."""
        nulls = (
            f"CAST(NULL AS {sql_type}) AS {name}"
            for name, sql_type in table.columns.items()
        )
        return self.spark.sql(f"SELECT {', '.join(nulls)} WHERE false")

    def _refuse_if_streamed(self, table: Table) -> None:
        if any(
            filesystem.glob_paths(self.spark, self.path(table), f"{BATCH_COLUMN}=*")
        ):
            raise ValueError(
                f"{self.path(table)} belongs to a stream; write to another lake"
            )

    def _batch_path(self, table: Table, batch_id: int) -> str:
        return f"{self.path(table)}/{BATCH_COLUMN}={batch_id}"


def _arrange_for_write(table: Table, df: DataFrame, whole: bool = False) -> DataFrame:
    """Conform, partition and sort `df` for writing.

    Rebalancing coalesces small partitions and splits large ones.
    """
    df = table.conform(df)
    sort_columns = table.order_key
    if table.partition_column:
        df = df.hint("rebalance", table.partition_column)
        sort_columns = (table.partition_column, *sort_columns)
    elif sort_columns and whole:
        return df.orderBy(*sort_columns)
    return df.sortWithinPartitions(*sort_columns) if sort_columns else df


def _write_parquet(
    table: Table, df: DataFrame, path: str, mode: str, **options: str
) -> None:
    writer = df.write.options(**filesystem.SUCCESS_MARKER_OPTIONS, **options)
    writer.parquet(path, mode, partitionBy=table.partition_column)
