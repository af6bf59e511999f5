"""Tests for the tables written by full refreshes."""

from __future__ import annotations
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.comparison import assert_matches_sql, collect_row_counts
from tests.tables import make_default_dimensions, make_staging_row, write_tables
from tillhouse.definitions import load_definition
from tillhouse.plans import fingerprints
from tillhouse.plans.dimensions import numbered_members
from tillhouse.plans.snowflake import refresh_snowflake
from tillhouse.schema import warehouse
from tillhouse.schema.members import STORES
from tillhouse.schema.staging import REJECTED, STAGING
from tillhouse.sources.lake import Lake

DISTINCT_GRAIN = {
    warehouse.SUPPLIER: "plans/supplier_dimension",
    warehouse.SELLER: "plans/seller_dimension",
    warehouse.STORE: "plans/store_dimension",
    warehouse.PRODUCT: "plans/product_dimension",
    warehouse.CUSTOMER_PET: "plans/pet_dimension",
    warehouse.CUSTOMER: "plans/customer_dimension",
    warehouse.SALES_FACT: "plans/sales_fact",
}

ROW_GRAIN = {
    **DISTINCT_GRAIN,
    warehouse.CUSTOMER_PET: "plans/row_grain_pets",
    warehouse.CUSTOMER: "plans/row_grain_customers",
    warehouse.SALES_FACT: "plans/row_grain_fact",
}


@pytest.mark.parametrize(
    ("at_row_grain", "expected"), [(False, DISTINCT_GRAIN), (True, ROW_GRAIN)]
)
def test_refresh_overwrites_snowflake_tables(
    spark, odd_dir, target, at_row_grain, expected
):
    write_tables(target.root, make_default_dimensions())

    refresh_snowflake(Lake(spark, odd_dir), target, at_row_grain)

    for table, definition_name in expected.items():
        assert_matches_sql(
            target.read(table), load_definition(definition_name), odd_dir
        )


def test_preserves_rejected_rows_and_loads_their_valid_dimension_members(target):
    invalid_row = make_staging_row(
        sale_date=" soon ", store_name=" Other ", store_state=""
    )
    write_tables(target.root, {STAGING: [make_staging_row(), invalid_row, invalid_row]})

    counts = dict(refresh_snowflake(target, target).collect())

    assert collect_row_counts(target.read(REJECTED)) == {tuple(invalid_row.values()): 2}
    assert (counts["sales_fact"], counts["rejected"], counts["store"]) == (1, 2, 2)


def test_fingerprint_collision_fails_load(spark, odd_dir, monkeypatch):
    monkeypatch.setattr(
        fingerprints, "fingerprint", lambda dimension: ["length(store_name) AS weak"]
    )
    stores_df = numbered_members(Lake(spark, odd_dir).read(STAGING), STORES)
    with pytest.raises(Exception, match="two store members share a fingerprint"):
        fingerprints.key_map(stores_df, STORES)
