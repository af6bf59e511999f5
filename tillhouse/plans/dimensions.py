"""Build the six dimension tables from staging.

Each holds its deduplicated, complete members, with surrogate keys assigned from 1 in natural key
order. The ids therefore depend only on which members occur, not on row order or duplicates.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators.lookup import lookup_join
from tillhouse.operators.ordering import with_row_numbers
from tillhouse.plans.staging import select_complete_rows, read_staging
from tillhouse.runtime.session import run_concurrently
from tillhouse.schema.members import (
    CUSTOMERS,
    PETS,
    PRODUCTS,
    SELLERS,
    STORES,
    SUPPLIERS,
    DimensionSpec,
)


def distinct_members(staging: DataFrame, kind: DimensionSpec) -> DataFrame:
    """Return the distinct natural keys of complete members, ignoring all other staging columns."""
    return select_complete_rows(staging, kind.natural_key).distinct()


def numbered_members(staging: DataFrame, kind: DimensionSpec) -> DataFrame:
    """Return `distinct_members` with a consecutive surrogate key `id`."""
    return with_row_numbers(distinct_members(staging, kind), kind.natural_key)


def assign_surrogate_keys(
    staging: DataFrame, kind: DimensionSpec
) -> dict[DimensionSpec, DataFrame]:
    """Assign surrogate keys to a dimension and its parent dimension, if any, concurrently."""
    specs = [kind, kind.parent] if kind.parent else [kind]
    tasks = [partial(numbered_members, staging, spec) for spec in specs]
    return dict(zip(specs, run_concurrently(staging.sparkSession, tasks)))


def to_dimension_rows(members: DataFrame, kind: DimensionSpec) -> DataFrame:
    """Map members to the dimension's schema. They must already have their id and any parent id."""
    column_mapping = kind.attributes
    return members.selectExpr(
        *(
            f"{column_mapping.get(column, column)} AS {column}"
            for column in kind.table.columns
        )
    )


def resolve_parent_keys(
    kind: DimensionSpec, members_by_dim: Mapping[DimensionSpec, DataFrame]
) -> DataFrame:
    """Build dimension rows, replacing the parent's natural key with its surrogate key.

    Parent ids follow natural key order, so child ids can be assigned without waiting for them.
    """
    members = members_by_dim[kind]
    if kind.parent:
        parents = members_by_dim[kind.parent].withColumnRenamed(
            "id", kind.parent.id_column
        )
        members = lookup_join(members, parents)
    return to_dimension_rows(members, kind)


def build_dimension(staging: DataFrame, kind: DimensionSpec) -> DataFrame:
    """Build one dimension from raw staging rows."""
    return resolve_parent_keys(kind, assign_surrogate_keys(staging, kind))


def dim_supplier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the supplier dimension."""
    return build_dimension(read_staging(spark, data_dir), SUPPLIERS)


def dim_pet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the pet dimension, with one row per distinct pet regardless of owner."""
    return build_dimension(read_staging(spark, data_dir), PETS)


def dim_seller(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the seller dimension. The postal code is optional."""
    return build_dimension(read_staging(spark, data_dir), SELLERS)


def dim_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the store dimension. The state is optional."""
    return build_dimension(read_staging(spark, data_dir), STORES)


def dim_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the customer dimension, with one row per customer and pet."""
    return build_dimension(read_staging(spark, data_dir), CUSTOMERS)


def dim_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the product dimension. A different price, stock or supplier creates a separate row."""
    return build_dimension(read_staging(spark, data_dir), PRODUCTS)
