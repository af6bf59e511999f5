"""Denormalized sales table with attributes from all six dimensions, for ad hoc reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.marts.inputs import FULL_NAME, REPORT_COLUMNS, MartInputs
from tillhouse.operators.lookup import lookup_join
from tillhouse.runtime.scratch import materialize
from tillhouse.runtime.session import run_concurrently
from tillhouse.schema.table import Table
from tillhouse.schema.warehouse import CUSTOMER, CUSTOMER_PET, SALES_FACT, SELLER
from tillhouse.sources.lake import Lake
from tillhouse.sources.storage import Storage

WIDE_SALES = Table(
    "wide_sales",
    {
        "sale_id": "bigint",
        "sale_date": "date",
        "sale_quantity": "int",
        "total_price": "decimal(12,2)",
        "customer_id": "bigint",
        "customer_name": "string",
        "customer_country": "string",
        "pet_type": "string",
        "seller_id": "bigint",
        "seller_name": "string",
        "store_id": "bigint",
        "store_name": "string",
        "store_city": "string",
        "store_country": "string",
        "product_id": "bigint",
        "product_name": "string",
        "product_category": "string",
        "product_price": "decimal(10,2)",
        "product_rating": "decimal(2,1)",
        "supplier_id": "bigint",
        "supplier_name": "string",
        "supplier_country": "string",
    },
    optional=("pet_type",),
)


def denormalize_sales(warehouse: Storage) -> DataFrame:
    """Join every sale to its dimensions, retaining sales to customers without a pet.

    The two snowflaked dimensions are flattened and materialized first. The fact table then joins
    four tables of known size, and is shuffled only for those too large to broadcast.
    """
    inputs = MartInputs(warehouse)
    customers = warehouse.read(CUSTOMER).selectExpr(
        *REPORT_COLUMNS[CUSTOMER], "customer_pet_id"
    )
    pets = warehouse.read(CUSTOMER_PET).selectExpr(
        "id AS customer_pet_id", "type AS pet_type"
    )
    flattened_dims = run_concurrently(
        warehouse.spark,
        [
            lambda: materialize(lookup_join(customers, pets, how="left"), "customers"),
            lambda: materialize(
                lookup_join(inputs.products, inputs.suppliers), "products"
            ),
        ],
    )
    sellers = warehouse.read(SELLER).selectExpr(
        "id AS seller_id", f"{FULL_NAME} AS seller_name"
    )
    sales = warehouse.read(SALES_FACT).withColumnRenamed("id", "sale_id")
    return WIDE_SALES.conform(
        lookup_join(sales, sellers, *flattened_dims, inputs.stores)
    )


def sales_denormalized(
    spark: SparkSession, data_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Overwrite the wide sales table in `target_dir` and return the stored table."""
    target = Lake.at(spark, target_dir)
    target.replace(WIDE_SALES, denormalize_sales(Lake(spark, data_dir)))
    return target.read(WIDE_SALES)
