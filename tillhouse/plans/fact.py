"""The sales fact table: complete staging rows with natural keys replaced by surrogate keys."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions.cleaning import with_pushdown_barrier
from tillhouse.operators.lookup import lookup_join
from tillhouse.operators.ordering import with_row_numbers
from tillhouse.plans.dimensions import numbered_members
from tillhouse.plans.fingerprints import fingerprint, fingerprint_columns, key_map
from tillhouse.plans.staging import (
    IS_COMPLETE,
    select_complete_rows,
    read_staging,
    typed_rows,
)
from tillhouse.runtime.scratch import materialize
from tillhouse.runtime.session import run_concurrently
from tillhouse.schema.members import SALE_DIMENSIONS, DimensionSpec
from tillhouse.schema.staging import STAGING_COLUMNS
from tillhouse.schema.warehouse import SALES_FACT

SALE_ORDER = ("sale_date", *SALES_FACT.foreign_keys, "sale_quantity", "total_price")

# Projects a typed staging row to only the columns the fact table needs.
FINGERPRINTED_SALE = (
    *(hash_expr for spec in SALE_DIMENSIONS for hash_expr in fingerprint(spec)),
    "sale_date",
    "sale_quantity",
    "sale_total_price AS total_price",
)


def fingerprinted_sales(staging: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Select the raw columns in `keep`, fingerprints and measures from complete staging rows."""
    sales = select_complete_rows(staging, keep=keep).selectExpr(
        *keep, *FINGERPRINTED_SALE
    )
    return materialize(sales, "sales")


def sales_and_rejected(staging: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split staging into `fingerprinted_sales` and the raw incomplete rows in a single pass."""
    df = typed_rows(staging, keep=[f"array({', '.join(STAGING_COLUMNS)}) AS cells"])
    rejected_expr = f"if({IS_COMPLETE}, NULL, cells) AS rejected"
    df = df.selectExpr(with_pushdown_barrier(*FINGERPRINTED_SALE, rejected_expr))
    df = materialize(df.selectExpr("*", "rejected IS NULL AS is_sale"), "sales")
    raw_exprs = (
        f"rejected[{index}] AS {column}" for index, column in enumerate(STAGING_COLUMNS)
    )
    return (
        df.filter("is_sale").drop("is_sale", "rejected"),
        df.filter("NOT is_sale").selectExpr(*raw_exprs),
    )


def with_member_ids(sales: DataFrame, key_maps: Sequence[DataFrame]) -> DataFrame:
    """Replace fingerprints with surrogate keys, or null if unmatched.

    `key_maps` must hold one map per entry of `SALE_DIMENSIONS`, in the same order.
    """
    resolved = sales
    for spec, key_map_df in zip(SALE_DIMENSIONS, key_maps, strict=True):
        resolved = lookup_join(resolved, key_map_df, how="left", like=sales).drop(
            *fingerprint_columns(spec)
        )
    return resolved


def resolve_sale_keys(
    staging: DataFrame,
    build_key_map: Callable[[DimensionSpec], DataFrame],
    keep: Sequence[str] = (),
) -> DataFrame:
    """Resolve the four dimension keys of each complete staging row.

    The sales and the key maps are prepared concurrently.
    """
    key_map_tasks = [partial(build_key_map, spec) for spec in SALE_DIMENSIONS]
    sales, *key_maps = run_concurrently(
        staging.sparkSession,
        [partial(fingerprinted_sales, staging, keep), *key_map_tasks],
    )
    return with_member_ids(sales, key_maps)


def fresh_key_map(staging: DataFrame, kind: DimensionSpec) -> DataFrame:
    """Return the key map of the dimension that a full refresh builds from `staging`."""
    return key_map(numbered_members(staging, kind), kind)


def assign_sale_ids(sales: DataFrame, first_id: int = 1) -> DataFrame:
    """Assign fact row ids to resolved sales in date order, so each output file covers few days."""
    return SALES_FACT.conform(with_row_numbers(sales, SALE_ORDER, first=first_id))


def build_fact(staging: DataFrame) -> DataFrame:
    """Build the fact table with one row per complete staging row, including duplicates."""
    return assign_sale_ids(resolve_sale_keys(staging, partial(fresh_key_map, staging)))


def fact_key_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the sales fact, with the ids of the dimensions built from the same staging table."""
    return build_fact(read_staging(spark, data_dir))
