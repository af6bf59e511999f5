"""Global row numbers, ranks and running sums that avoid a single-partition window.

Rows are split into ordered blocks. Each block is numbered or summed independently and then offset
by the total of the preceding blocks, so the global step only processes one row per block.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.operators.lookup import lookup_join
from tillhouse.runtime.scratch import materialize

# `monotonically_increasing_id` stores the row index within a partition in this many low bits and
# the partition id in the upper bits.
_ROW_BITS = 33

# Running sums are computed over blocks of at most 2^18 rows.
_BLOCK_BITS = 18


def with_row_numbers(
    df: DataFrame,
    order_by: Sequence[str | Column],
    output_col: str = "id",
    first: int = 1,
) -> DataFrame:
    """Add consecutive row numbers starting at `first`, in the given order with nulls first.

    Equivalent to `row_number() OVER (ORDER BY ...)`; tied rows get consecutive numbers. The result
    is materialized in a scratch table, so the numbers are stable across later actions.
    """
    sorted_df = _materialize_sorted(df, order_by)
    partition_id = F.shiftright("_slot", _ROW_BITS).cast("int")
    starts = ", ".join(
        f"{first + offset}L"
        for offset in _compute_partition_offsets(sorted_df, partition_id)
    )
    row_number = (
        F.expr(f"array({starts})")[partition_id] + F.col("_slot") % 2**_ROW_BITS
    )
    return sorted_df.select(row_number.alias(output_col), "*").drop("_slot")


def with_ranks(
    df: DataFrame, value_col: str, partition_by: Sequence[str], output_col: str
) -> DataFrame:
    """Rank rows by `value_col` descending within each group, like `rank()`.

    The value and grouping columns must not be null. Each rank is derived from the difference
    between the row numbers of the group's first row and the first tied row.
    """
    numbered = with_row_numbers(df, [*partition_by, F.desc(value_col)], "_number")
    group_starts = numbered.groupBy(*partition_by).agg(
        F.min("_number").alias("_group_start")
    )
    tie_starts = numbered.groupBy(*partition_by, value_col).agg(
        F.min("_number").alias("_tie_start")
    )
    rank = F.col("_tie_start") - F.col("_group_start") + 1
    return lookup_join(numbered, tie_starts, group_starts).select(
        *df.columns, rank.alias(output_col)
    )


def with_running_sums(
    df: DataFrame,
    order_by: Sequence[str | Column],
    sums: Mapping[str, str | Column],
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Add a running sum column, including the current row, for each entry in `sums`.

    The sums restart in each `partition_by` group. A group may be of any size; its key must not
    be null.
    """
    sorted_df = _materialize_sorted(df, [*partition_by, *order_by])
    blocks_df = sorted_df.withColumn("_block", F.shiftright("_slot", _BLOCK_BITS))
    summed_df = with_blockwise_running_sums(
        blocks_df, "_block", "_slot", sums, partition_by
    )
    return summed_df.drop("_block", "_slot")


def with_blockwise_running_sums(
    df: DataFrame,
    block: str,
    position: str,
    sums: Mapping[str, str | Column],
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Like `with_running_sums`, for rows already assigned to ordered blocks of bounded size.

    Rows are ordered by the column `block`, then by `position`. The input is scanned twice.
    """
    block_key = [*partition_by, block]
    row_window = Window.partitionBy(*block_key).orderBy(position)
    row_window = row_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    block_window = Window.partitionBy(*partition_by).orderBy(block)

    local_sums = {name: F.sum(value).over(row_window) for name, value in sums.items()}
    block_totals = (F.sum(value).alias(name) for name, value in sums.items())
    offset_cols = {
        f"_before_{name}": F.sum(name).over(block_window) - F.col(name) for name in sums
    }
    offsets = (
        df.groupBy(*block_key).agg(*block_totals).withColumns(offset_cols).drop(*sums)
    )
    return (
        df.withColumns(local_sums)
        .join(offsets, block_key, "left")
        .withColumns({name: F.col(f"_before_{name}") + F.col(name) for name in sums})
        .drop(*offset_cols)
    )


def _materialize_sorted(df: DataFrame, order_by: Sequence[str | Column]) -> DataFrame:
    """Sort rows globally and materialize them with an increasing, non-consecutive id `_slot`.

    The source partition id breaks ties, so a skewed sort key can span several range partitions.
    """
    sorted_df = df.withColumn("_origin", F.spark_partition_id()).orderBy(
        *order_by, "_origin"
    )
    indexed_df = sorted_df.withColumn("_slot", F.monotonically_increasing_id())
    return materialize(indexed_df.drop("_origin"), "sorted")


def _compute_partition_offsets(sorted_df: DataFrame, partition_id: Column) -> list[int]:
    """Return the number of rows preceding each partition that `sorted_df` was written from."""
    # Spark writes a file for partition 0 even if it is empty, so a single file must belong to it.
    if len(sorted_df.inputFiles()) <= 1:
        return [0]
    row_counts = dict(sorted_df.groupBy(partition_id).count().collect())
    preceding_counts = (
        row_counts.get(index, 0) for index in range(max(row_counts, default=0))
    )
    return list(accumulate(preceding_counts, initial=0))
