"""General-purpose DataFrame helpers."""

from __future__ import annotations

import json
from collections.abc import Collection, Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.runtime.session import shuffle_partitions

COPIES_PER_CHUNK = 1024
MIN_COPIES_PER_TASK = 50_000


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)


def top_k(df: DataFrame, k: int, *order_by: str | Column) -> DataFrame:
    """Return the top `k` rows. Each task keeps only its local top `k`, avoiding a full sort.

    End `order_by` with a unique tiebreaker column for deterministic results.
    """
    return df.orderBy(*order_by).limit(k)


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], **column_types: str
) -> DataFrame:
    """Create a small literal DataFrame. Unlike `createDataFrame`, this starts no Python workers."""
    rows_json = json.dumps([dict(zip(column_types, row, strict=True)) for row in rows])
    fields = ", ".join(
        f"{column}: {sql_type}" for column, sql_type in column_types.items()
    )
    return spark.tvf.inline(F.from_json(F.lit(rows_json), f"array<struct<{fields}>>"))


def fill_missing_labels(
    report: DataFrame,
    column: str,
    labels: Iterable[str],
    nullable: Collection[str] = (),
) -> DataFrame:
    """Return one report row per label, filling null metrics with 0 unless listed in `nullable`."""
    labels_df = create_literal_df(
        report.sparkSession, zip(labels), **{column: "string"}
    )
    fill_columns = [
        name for name in report.columns if name != column and name not in nullable
    ]
    return labels_df.join(report, column, "left").fillna(0, fill_columns)


def null_safe_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    nullable: Collection[str],
    how: str = "inner",
) -> DataFrame:
    """Join on `keys` with null-safe equality for `nullable` keys, keeping the left key columns."""
    aliases = {key: f"_right_{key}" for key in keys}
    conditions = [
        (
            F.col(key).eqNullSafe(F.col(alias))
            if key in nullable
            else F.col(key) == F.col(alias)
        )
        for key, alias in aliases.items()
    ]
    return left.join(right.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def repeat_rows(df: DataFrame, count_column: str, index_column: str) -> DataFrame:
    """Emit each row `count_column` times (at least once), with a zero-based `index_column`.

    The copies are split into chunks and repartitioned before the final explode, so a row with
    billions of copies causes neither a huge array nor a straggler task.
    """
    total_rows = df.agg(F.sum(count_column)).first()[0] or 0
    num_partitions = min(
        total_rows // MIN_COPIES_PER_TASK + 1, shuffle_partitions(df.sparkSession)
    )
    last_index = F.col(count_column).cast("bigint") - 1
    chunk_starts = F.sequence(F.lit(0), last_index, F.lit(COPIES_PER_CHUNK))
    chunk_indices = F.sequence(
        "_start", F.least(F.col("_start") + (COPIES_PER_CHUNK - 1), last_index)
    )
    return (
        df.withColumn("_start", F.explode(chunk_starts))
        .repartition(num_partitions)
        .withColumn(index_column, F.explode(chunk_indices))
        .drop("_start")
    )
