"""Incremental load of the snowflake schema from a stream of staging rows.

Each micro-batch merges its dimension members with those from earlier batches, then appends its
sales. Every table has one directory per batch, and a retry writes only the uncommitted directories.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillhouse.operators.lookup import lookup_join
from tillhouse.plans.fact import assign_sale_ids, sales_and_rejected, with_member_ids
from tillhouse.plans.fingerprints import key_map
from tillhouse.plans.merge import merge_members, next_id, read_existing_members
from tillhouse.runtime.scratch import materialize
from tillhouse.runtime.session import run_concurrently
from tillhouse.schema.members import (
    CUSTOMERS,
    PRODUCTS,
    SALE_DIMENSIONS,
    SELLERS,
    STORES,
    DimensionSpec,
)
from tillhouse.schema.staging import REJECTED, STAGING
from tillhouse.schema.table import Table
from tillhouse.schema.warehouse import SALES_FACT
from tillhouse.sources.lake import Lake
from tillhouse.streaming import runner
from tillhouse.streaming.history import BatchHistory

# Human-readable label columns for each dimension of a sale.
MEMBER_LABELS = {
    CUSTOMERS: ("customer_email", "customer_pet_name"),
    SELLERS: ("seller_email",),
    STORES: ("store_email",),
    PRODUCTS: ("product_name", "supplier_name"),
}

_STREAM = "snowflake"


def start_snowflake_load(
    source: Lake, target: Lake, every: str | None = None
) -> StreamingQuery:
    """Load raw staging rows into the seven tables as they arrive, quarantining incomplete ones.

    Loaded sales cannot be retracted, so the query fails if staging is replaced. In that case,
    reload into a new lake.
    """
    generation = runner.get_initial_generation(source, STAGING, target, _STREAM)
    process_batch = runner.with_generation_check(
        partial(_load_batch, target), source, STAGING, generation
    )
    return runner.start(
        source.read_stream(STAGING), process_batch, target, _STREAM, every
    )


def read_labelled_sales(warehouse: Lake) -> DataFrame:
    """Return the sales fact rows joined to their dimension labels."""
    read_table = warehouse.read_or_empty
    dimension_dfs = (
        read_existing_members(read_table, dimension).selectExpr(
            f"id AS {dimension.id_column}", *labels
        )
        for dimension, labels in MEMBER_LABELS.items()
    )
    sales_df = read_table(SALES_FACT).drop("id")
    labels = (label for labels in MEMBER_LABELS.values() for label in labels)
    return lookup_join(sales_df, *dimension_dfs).selectExpr(*sales_df.columns, *labels)


def stream_snowflake_load(
    spark: SparkSession, data_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Update the snowflake schema in `target_dir` from staging, and return its labelled sales."""
    target = Lake.at(spark, target_dir)
    start_snowflake_load(Lake(spark, data_dir), target).awaitTermination()
    return read_labelled_sales(target)


def _load_batch(target: Lake, batch: DataFrame, batch_id: int) -> None:
    # Every scan of a micro-batch reads all columns. Materialize it for per-dimension column pruning.
    staging_df = materialize(batch, "batch")
    history = BatchHistory(target, runner.get_state_lake(target, _STREAM))
    read_table = partial(history.before, batch_id=batch_id)

    def append_rows(table: Table, df: DataFrame) -> None:
        target.complete_batches({table: df}, batch_id)

    def merge_and_build_key_map(dimension: DimensionSpec) -> DataFrame:
        return key_map(
            merge_members(staging_df, read_table, append_rows, dimension), dimension
        )

    merges = [
        partial(merge_and_build_key_map, dimension) for dimension in SALE_DIMENSIONS
    ]
    (sales_df, rejected_df), *key_maps = run_concurrently(
        target.spark, [partial(sales_and_rejected, staging_df), *merges]
    )
    fact_df = assign_sale_ids(
        with_member_ids(sales_df, key_maps), next_id(read_table(SALES_FACT))
    )
    target.complete_batches({SALES_FACT: fact_df, REJECTED: rejected_df}, batch_id)
