"""Tests that constraint checks detect exactly the injected violations."""

from __future__ import annotations

import pytest

from tests.comparison import collect_row_counts
from tests.tables import make_default_dimensions, make_typed_row, write_tables
from tillhouse.operators.constraints import (
    ConstraintError,
    get_declared_rules,
    enforce_constraints,
)
from tillhouse.quality.keys import dq_foreign_key, dq_warehouse_constraints
from tillhouse.quality.reconciliation import dq_mart_reconciliation
from tillhouse.schema.warehouse import (
    CUSTOMER,
    FACT_FEED,
    PRODUCT,
    SALES_FACT,
    SNOWFLAKE,
)
from tillhouse.sources.lake import Lake


@pytest.fixture
def broken_dir(tmp_path) -> str:
    customer_overrides = [
        {},
        {"id": 2, "customer_pet_id": None},
        {"id": 3, "email": None},
    ]
    sale_overrides = [
        {},
        {},
        {},
        {"id": None},
        {"id": 2, "store_id": 0},
        {"id": 3, "product_id": 2},
    ]
    invalid_tables = {
        CUSTOMER: [
            make_typed_row(CUSTOMER, **overrides) for overrides in customer_overrides
        ],
        PRODUCT: [
            make_typed_row(PRODUCT),
            make_typed_row(PRODUCT, id=2, supplier_id=9),
        ],
        SALES_FACT: [
            make_typed_row(SALES_FACT, **overrides) for overrides in sale_overrides
        ],
        FACT_FEED: [],
    }
    return write_tables(tmp_path, make_default_dimensions() | invalid_tables)


def test_valid_warehouse_passes_all_constraints(spark, odd_dir):
    report_df = dq_warehouse_constraints(spark, odd_dir)
    assert collect_row_counts(report_df.select("violations")) == {
        (0,): len(get_declared_rules(SNOWFLAKE))
    }


def test_violations_are_counted_per_constraint(spark, broken_dir):
    assert set(
        collect_row_counts(
            dq_warehouse_constraints(spark, broken_dir).filter("violations > 0")
        )
    ) == {
        ("customer", "email", "not_null", 1),
        ("product", "supplier_id", "foreign_key", 1),
        ("sales_fact", "id", "not_null", 1),
        ("sales_fact", "id", "primary_key", 2),
        ("sales_fact", "store_id", "foreign_key", 1),
    }


def test_enforcement_error_lists_violated_constraints(spark, broken_dir):
    lake = Lake(spark, broken_dir)
    with pytest.raises(ConstraintError, match="sales_fact.id primary_key: 2 rows"):
        enforce_constraints({table: lake.read(table) for table in SNOWFLAKE})


def test_null_foreign_key_is_not_reported_as_orphan(spark, broken_dir):
    assert collect_row_counts(dq_foreign_key(spark, broken_dir)) == {
        ("wh_product", "supplier_id", 9, 1): 1
    }


def test_reconciliation_reports_marts_that_drop_orphaned_sales(spark, broken_dir):
    gaps_df = dq_mart_reconciliation(spark, broken_dir).filter("orders_gap <> 0")
    assert set(
        collect_row_counts(gaps_df.select("table_name", "orders_gap", "revenue_gap"))
    ) == {
        ("dm_store_sales_distribution", 1, 1),
        ("dm_supplier_country_sales", 1, 1),
    }
