"""Seller reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.measures import (
    avg_order_value,
    rollup_aggregates,
    aggregate_sales,
)
from tillhouse.marts.inputs import FULL_NAME
from tillhouse.operators.ordering import with_ranks
from tillhouse.schema.warehouse import SALES_FACT, SELLER
from tillhouse.sources.lake import Lake


def rank_sellers(sales: DataFrame, sellers: DataFrame) -> DataFrame:
    """Aggregate sales by seller and rank by revenue within each country; ties share a rank."""
    totals = (
        aggregate_sales(sales, "seller_id", "customer_id")
        .groupBy("seller_id")
        .agg(*rollup_aggregates(), F.count("*").alias("customers_count"))
        .select(
            "seller_id",
            "total_revenue",
            "orders_count",
            "customers_count",
            avg_order_value(),
        )
    )
    sellers_with_totals = (
        sellers.selectExpr(
            "id AS seller_id",
            f"{FULL_NAME} AS seller_name",
            "country AS seller_country",
        )
        .join(totals, "seller_id", "left")
        .fillna(0, ["total_revenue", "orders_count", "customers_count"])
    )
    return with_ranks(
        sellers_with_totals, "total_revenue", ["seller_country"], "country_rank"
    )


def seller_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each seller's revenue, customer count, average order value and in-country rank."""
    lake = Lake(spark, data_dir)
    return rank_sellers(lake.read(SALES_FACT), lake.read(SELLER))
