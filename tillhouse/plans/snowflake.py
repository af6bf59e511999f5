"""Full refresh of the snowflake schema from staging.

All seven tables are built and validated against their constraints before the target is modified,
and ids are deterministic. An interrupted run can therefore be recovered by rerunning it.
"""

from __future__ import annotations

from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators.constraints import enforce_constraints
from tillhouse.plans import row_grain
from tillhouse.plans.dimensions import resolve_parent_keys, assign_surrogate_keys
from tillhouse.plans.fact import assign_sale_ids, sales_and_rejected, with_member_ids
from tillhouse.plans.fingerprints import key_map
from tillhouse.runtime.scratch import materialize, scratch_scope
from tillhouse.runtime.session import run_concurrently
from tillhouse.schema.members import CUSTOMERS, PETS, SALE_DIMENSIONS, DimensionSpec
from tillhouse.schema.staging import REJECTED, STAGING
from tillhouse.schema.table import Table
from tillhouse.schema.warehouse import SALES_FACT, SNOWFLAKE
from tillhouse.sources.lake import Lake
from tillhouse.sources.storage import Storage, build_row_count_report


class _DimensionBranch(NamedTuple):
    """A dimension referenced by the fact table, its parent dimension if any, and its key map."""

    dimensions: dict[Table, DataFrame]
    key_map: DataFrame


def build_snowflake(
    staging: DataFrame, at_row_grain: bool = False
) -> dict[Table, DataFrame]:
    """Build the six dimensions, the fact table and the rejected rows from raw staging rows.

    With `at_row_grain`, pets are not deduplicated; see `tillhouse.plans.row_grain`.
    """
    builders = {
        kind: partial(_build_dimension_branch, staging, kind)
        for kind in SALE_DIMENSIONS
    }
    if at_row_grain:
        builders[CUSTOMERS] = partial(_build_row_grain_customers, staging)
    (sales, rejected), *branches = run_concurrently(
        staging.sparkSession, [partial(sales_and_rejected, staging), *builders.values()]
    )
    sales = with_member_ids(sales, [branch.key_map for branch in branches])
    return {
        **{table: df for branch in branches for table, df in branch.dimensions.items()},
        SALES_FACT: (
            row_grain.fan_out_sales(sales) if at_row_grain else assign_sale_ids(sales)
        ),
        REJECTED: rejected,
    }


@scratch_scope()
def refresh_snowflake(
    source: Storage, target: Storage, at_row_grain: bool = False
) -> DataFrame:
    """Overwrite the seven tables and the rejected rows from staging; return their row counts."""
    tables = build_snowflake(source.extract(STAGING), at_row_grain)
    enforce_constraints({table: tables[table] for table in SNOWFLAKE})
    return build_row_count_report(target.spark, target.replace_all(tables))


def snowflake_full_refresh(
    spark: SparkSession, data_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Rebuild the snowflake schema in `target_dir` from the staging table in `data_dir`."""
    return refresh_snowflake(Lake(spark, data_dir), Lake.at(spark, target_dir))


def _build_dimension_branch(
    staging: DataFrame, kind: DimensionSpec
) -> _DimensionBranch:
    keyed_members = assign_surrogate_keys(staging, kind)
    dimensions = {
        spec.table: resolve_parent_keys(spec, keyed_members) for spec in keyed_members
    }
    if not kind.parent:
        return _DimensionBranch(dimensions, key_map(keyed_members[kind], kind))
    # Materialize the parent join, since both the constraint checks and the load read the dimension.
    materialize_dimension = partial(materialize, dimensions[kind.table], kind.name)
    dimensions[kind.table], dimension_key_map = run_concurrently(
        staging.sparkSession,
        [materialize_dimension, partial(key_map, keyed_members[kind], kind)],
    )
    return _DimensionBranch(dimensions, dimension_key_map)


def _build_row_grain_customers(staging: DataFrame) -> _DimensionBranch:
    pet_ranges = row_grain.build_pet_id_ranges(staging)
    customer_ranges = row_grain.build_customer_id_ranges(staging, pet_ranges)
    dimensions = {
        PETS.table: row_grain.expand_id_ranges(pet_ranges, PETS),
        CUSTOMERS.table: row_grain.expand_id_ranges(customer_ranges, CUSTOMERS),
    }
    return _DimensionBranch(
        dimensions, row_grain.build_customer_key_map(customer_ranges)
    )
