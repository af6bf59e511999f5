"""Match staged members against existing dimensions and insert the new ones.

Unlike a full refresh, a merge preserves existing surrogate keys and assigns new ones after the
current maximum. If existing rows share a natural key, the smallest id is used.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators.lookup import lookup_join
from tillhouse.operators.ordering import with_row_numbers
from tillhouse.plans.dimensions import to_dimension_rows, numbered_members
from tillhouse.plans.fact import resolve_sale_keys
from tillhouse.plans.fingerprints import key_map
from tillhouse.plans.staging import select_complete_rows
from tillhouse.runtime.scratch import materialize, scratch_scope
from tillhouse.runtime.session import fits_broadcast, run_concurrently
from tillhouse.schema.members import CUSTOMERS, PRODUCTS, DimensionSpec
from tillhouse.schema.staging import STAGING
from tillhouse.schema.table import Table
from tillhouse.schema.warehouse import SALES_FACT
from tillhouse.sources.lake import Lake

ReadTable = Callable[[Table], DataFrame]
AddRows = Callable[[Table, DataFrame], None]


def next_id(df: DataFrame) -> int:
    """Return the table's maximum id plus one, or 1 if it is empty."""
    return df.selectExpr("coalesce(max(id), 0) + 1").first()[0]


def read_existing_members(
    read: ReadTable, kind: DimensionSpec, near: DataFrame | None = None
) -> DataFrame:
    """Return the `id` and natural key of existing dimension rows, excluding orphaned rows.

    Pass `near` if only matches for those members are needed. When their hashes are small enough
    to broadcast, a large dimension is prefiltered with a semi join before any shuffle.
    """
    alias_exprs = (
        f"{column} AS {staging_col}" for column, staging_col in kind.attributes.items()
    )
    dim_df = read(kind.table).selectExpr("id", *alias_exprs, *kind.table.foreign_keys)
    if near is not None and not fits_broadcast(dim_df):
        attribute_hash = F.xxhash64(*kind.attributes.values())
        hashes = materialize(
            near.select(attribute_hash.alias("_hash")).distinct(), "member-hashes"
        )
        if fits_broadcast(hashes):
            dim_df = dim_df.join(hashes, attribute_hash == F.col("_hash"), "left_semi")
    if kind.parent:
        join_key = kind.parent.id_column
        parents = read_existing_members(read, kind.parent, near).withColumnRenamed(
            "id", join_key
        )
        dim_df = lookup_join(dim_df, parents).drop(join_key)
    return dim_df


def match_staged_members(
    staging: DataFrame, read: ReadTable, kind: DimensionSpec
) -> DataFrame:
    """Return each distinct staged member with its existing `id`, or a null `id` if it is new.

    A union followed by a group-by needs one shuffle where a join needs three, and grouping is
    null-safe.
    """
    staged = select_complete_rows(staging, kind.natural_key)
    existing = read_existing_members(read, kind, near=staged)
    return (
        staged.unionByName(existing, allowMissingColumns=True)
        .groupBy(*kind.natural_key)
        .agg(F.min("id").alias("id"), F.bool_or(F.isnull("id")).alias("is_staged"))
        .filter("is_staged")
        .drop("is_staged")
    )


def merge_members(
    staging: DataFrame, read: ReadTable, append: AddRows, kind: DimensionSpec
) -> DataFrame:
    """Insert new members into a dimension, parents first; return all staged members with ids."""
    matched = materialize(match_staged_members(staging, read, kind), "matched")
    inserts = matched.filter("id IS NULL").drop("id")
    if kind.parent:
        parents = merge_members(staging, read, append, kind.parent)
        inserts = lookup_join(
            inserts, parents.withColumnRenamed("id", kind.parent.id_column)
        )
    order_by = [*kind.attributes.values(), *kind.table.foreign_keys]
    inserts = with_row_numbers(inserts, order_by, first=next_id(read(kind.table)))
    append(kind.table, to_dimension_rows(inserts, kind))
    return matched.filter("id IS NOT NULL").unionByName(
        inserts.drop(*kind.table.foreign_keys)
    )


@scratch_scope()
def merge_dimension(source: Lake, target: Lake, kind: DimensionSpec) -> DataFrame:
    """Merge staged members into the target dimension and return it with an `is_new` flag.

    If the dimension or its parent is missing from the target, it is first copied from the source.
    """
    if target.url != source.url:
        tables = (*kind.table.foreign_keys.values(), kind.table)
        copy_tasks = [
            partial(target.create_once, table, source.read(table)) for table in tables
        ]
        run_concurrently(target.spark, copy_tasks)
    first_new_id = next_id(target.read(kind.table))
    merge_members(source.read(STAGING), target.read, target.append, kind)
    return target.read(kind.table).withColumn("is_new", F.col("id") >= first_new_id)


def look_up_keys(staging: DataFrame, read: ReadTable) -> DataFrame:
    """Look up existing surrogate keys for each complete staging row. Unmatched keys are null."""

    def build_existing_key_map(kind: DimensionSpec) -> DataFrame:
        return key_map(match_staged_members(staging, read, kind), kind)

    sales = resolve_sale_keys(staging, build_existing_key_map, keep=["id"])
    return sales.selectExpr(*SALES_FACT.columns).withColumnRenamed("id", "source_id")


def remap_product_ids(staging: DataFrame, read: ReadTable) -> DataFrame:
    """Map existing product ids to those a full refresh from `staging` would assign."""
    refreshed = numbered_members(staging, PRODUCTS).withColumnRenamed("id", "new_id")
    existing = read_existing_members(read, PRODUCTS).withColumnRenamed("id", "old_id")
    status = "if(new_id IS NULL, 'removed', 'kept') AS status"
    mapped = materialize(
        lookup_join(existing, refreshed, how="left").selectExpr(
            "old_id", "new_id", status, "product_name"
        ),
        "remapped",
    )
    added = refreshed.join(mapped.select("new_id").distinct(), "new_id", "left_anti")
    return mapped.unionByName(
        added.selectExpr("new_id", "'added' AS status", "product_name"),
        allowMissingColumns=True,
    )


def staging_key_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve staged sales against the existing dimensions to identify unmatched members."""
    lake = Lake(spark, data_dir)
    return look_up_keys(lake.read(STAGING), lake.read)


def dim_product_id_remap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the old and new ids of the products a full refresh would keep, remove or add.

    A full refresh reassigns all product ids, so systems that store the old ids need this mapping.
    """
    lake = Lake(spark, data_dir)
    return remap_product_ids(lake.read(STAGING), lake.read)


def dim_customer_merge(
    spark: SparkSession, data_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Merge the staged customers and pets into the copies of their dimensions in `target_dir`."""
    return merge_dimension(Lake(spark, data_dir), Lake.at(spark, target_dir), CUSTOMERS)


def dim_product_merge(
    spark: SparkSession, data_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Merge staged products and suppliers into the copies of their dimensions in `target_dir`."""
    return merge_dimension(Lake(spark, data_dir), Lake.at(spark, target_dir), PRODUCTS)
