"""Helpers for reading corpus tables, selecting the holdout split and building row keys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ROW_KEY = ["key_id", "key_text"]

_NULL_ID_SENTINEL = 2**63 - 1


def table_path(data_dir: str, name: str) -> str:
    """Return the Parquet path of a table in the corpus directory."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table: `documents`, `labels`, `benchmark` or `pages`."""
    return spark.read.parquet(table_path(data_dir, name))


def is_held_out(num_folds: int) -> Column:
    """Return whether `doc_id` hashes to the first of `num_folds` folds. False for null ids."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(0)


def row_key(documents: DataFrame) -> dict[str, Column]:
    """Build a composite key from the id and text hash, since ids may be null or duplicated.

    The key columns are never null and sort by id, with null ids last.
    """
    key_id = F.coalesce(documents["doc_id"].cast("bigint"), F.lit(_NULL_ID_SENTINEL))
    return dict(zip(ROW_KEY, [key_id, F.xxhash64(documents["text"])]))


def with_row_key(documents: DataFrame) -> DataFrame:
    """Select `doc_id` and `text`, and add the `row_key` columns."""
    return documents.select("doc_id", "text").withColumns(row_key(documents))
