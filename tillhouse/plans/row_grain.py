"""Row-grain snowflake schema, for teams that must match a load that did not deduplicate pets.

Such a load stores one pet per staging row. A pet that appears n times has n ids, each of its owners
has n customer rows, and each of their sales is loaded n times.

This module avoids n-by-n joins and never sorts the expanded rows. Copies of a pet or customer have
consecutive ids, so they are represented as a single id range: a starting `id` and a number of
`copies`. Only the final step expands the ranges into rows and computes each row's id.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators.frames import repeat_rows
from tillhouse.operators.lookup import lookup_join
from tillhouse.operators.ordering import with_running_sums
from tillhouse.plans.dimensions import to_dimension_rows, distinct_members
from tillhouse.plans.fact import SALE_ORDER, fresh_key_map, resolve_sale_keys
from tillhouse.plans.fingerprints import key_map
from tillhouse.plans.staging import select_complete_rows, read_staging
from tillhouse.runtime.scratch import materialize
from tillhouse.schema.members import CUSTOMERS, PETS, DimensionSpec
from tillhouse.schema.warehouse import SALES_FACT


def build_pet_id_ranges(staging: DataFrame) -> DataFrame:
    """Return an id range for each distinct pet, with one id per staging row it appears in."""
    natural_key = PETS.natural_key
    pets = (
        select_complete_rows(staging, natural_key)
        .groupBy(*natural_key)
        .agg(F.count("*").alias("copies"))
    )
    return _assign_id_ranges(pets, natural_key)


def build_customer_id_ranges(staging: DataFrame, pet_ranges: DataFrame) -> DataFrame:
    """Return an id range for each distinct customer, with one id per copy of their pet."""
    customers = lookup_join(
        distinct_members(staging, CUSTOMERS),
        pet_ranges.withColumnRenamed("id", PETS.id_column),
        like=select_complete_rows(staging, PETS.natural_key),
    )
    return _assign_id_ranges(customers, CUSTOMERS.natural_key)


def expand_id_ranges(id_ranges: DataFrame, kind: DimensionSpec) -> DataFrame:
    """Expand pet or customer id ranges to rows. A customer's nth copy references the pet's nth."""
    offset_keys = {
        key: F.col(key) + F.col("copy") for key in ("id", *kind.table.foreign_keys)
    }
    return to_dimension_rows(
        repeat_rows(id_ranges, "copies", "copy").withColumns(offset_keys), kind
    )


def build_customer_key_map(id_ranges: DataFrame) -> DataFrame:
    """Build the key map that resolves a sale to its customer's starting id and copy count."""
    return key_map(id_ranges, CUSTOMERS, "copies")


def fan_out_sales(sales: DataFrame) -> DataFrame:
    """Expand sales resolved by `build_customer_key_map` into one fact row per customer copy.

    Fact ids are ordered by date, then customer. A customer's sales on one day therefore form a
    contiguous run, which is repeated consecutively for each copy.
    """
    sales = with_running_sums(
        sales, SALE_ORDER, {"place": F.lit(1), "rows_so_far": "copies"}
    )
    sales = materialize(sales, "placed-sales")
    runs = sales.groupBy("sale_date", "customer_id").agg(
        F.count("*").alias("run_length"),
        F.min("place").alias("first_place"),
        F.min(F.col("rows_so_far") - F.col("copies") + 1).alias("first_id"),
    )
    fact = repeat_rows(lookup_join(sales, runs), "copies", "copy").withColumns(
        {
            "id": F.expr("first_id + copy * run_length + place - first_place"),
            "customer_id": F.expr("customer_id + copy"),
        }
    )
    return SALES_FACT.conform(fact)


def build_row_grain_fact(staging: DataFrame) -> DataFrame:
    """Build the fact table at row grain from raw staging rows."""
    return fan_out_sales(resolve_sale_keys(staging, partial(_build_key_map, staging)))


def dim_pet_row_grain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the pet dimension with one row per staging row."""
    return expand_id_ranges(build_pet_id_ranges(read_staging(spark, data_dir)), PETS)


def dim_customer_row_grain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the customer dimension with one row per customer and stored copy of their pet."""
    staging = read_staging(spark, data_dir)
    return expand_id_ranges(
        build_customer_id_ranges(staging, build_pet_id_ranges(staging)), CUSTOMERS
    )


def fact_row_grain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the sales fact with each sale repeated once per stored copy of its customer's pet."""
    return build_row_grain_fact(read_staging(spark, data_dir))


def _assign_id_ranges(members: DataFrame, order_by: Sequence[str]) -> DataFrame:
    id_ranges = with_running_sums(members, order_by, {"last_id": "copies"})
    return materialize(
        id_ranges.selectExpr("last_id - copies + 1 AS id", *members.columns), "spans"
    )


def _build_key_map(staging: DataFrame, kind: DimensionSpec) -> DataFrame:
    if kind is CUSTOMERS:
        return build_customer_key_map(
            build_customer_id_ranges(staging, build_pet_id_ranges(staging))
        )
    return fresh_key_map(staging, kind)
