"""Post-load checks that reconcile stored tables with their sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.measures import MONEY_TYPE, money_sum
from tillhouse.marts import periods, products, stores, suppliers
from tillhouse.marts.mart import DEFAULT_AS_OF
from tillhouse.operators.frames import union_all, fill_missing_labels
from tillhouse.plans.mart_refresh import refresh_marts
from tillhouse.schema.staging import STAGING
from tillhouse.schema.warehouse import SALES_FACT, SNOWFLAKE
from tillhouse.sources.lake import Lake
from tillhouse.sources.storage import Storage

# These marts count each sale exactly once, so their totals must match the fact table.
ADDITIVE_MARTS = (
    products.REVENUE_BY_CATEGORY,
    periods.SALES_MONTHLY_TREND,
    periods.SALES_YEARLY_TREND,
    periods.REVENUE_BY_QUARTER,
    stores.STORE_SALES_DISTRIBUTION,
    suppliers.SUPPLIER_COUNTRY_SALES,
)


def reconcile_marts(fact: DataFrame, storage: Storage) -> DataFrame:
    """Return each additive mart's revenue and order totals and their shortfall against `fact`."""
    mart_rows = union_all(
        storage.read(mart.table)
        .withColumnRenamed("sales_count", "orders_count")
        .selectExpr(f"'{mart.name}' AS table_name", "total_revenue", "orders_count")
        for mart in ADDITIVE_MARTS
    )
    mart_totals = mart_rows.groupBy("table_name").agg(
        F.count("*").alias("mart_rows"),
        money_sum("total_revenue").alias("total_revenue"),
        F.sum("orders_count").alias("orders_count"),
    )
    revenue = F.coalesce(money_sum("total_price"), F.lit(0)).alias("revenue")
    fact_totals = fact.agg(F.struct(revenue, F.count("*").alias("orders"))).scalar()
    return (
        fill_missing_labels(
            mart_totals, "table_name", [mart.name for mart in ADDITIVE_MARTS]
        )
        .withColumn("fact", fact_totals)
        .withColumn(
            "revenue_gap",
            (F.col("fact.revenue") - F.col("total_revenue")).cast(MONEY_TYPE),
        )
        .withColumn("orders_gap", F.col("fact.orders") - F.col("orders_count"))
        .drop("fact")
    )


def dq_mart_reconciliation(
    spark: SparkSession, data_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Refresh the six additive marts in `target_dir` and reconcile them with the fact table."""
    source = Lake(spark, data_dir)
    target = Lake.at(spark, target_dir)
    refresh_marts(source, target, DEFAULT_AS_OF, ADDITIVE_MARTS)
    return reconcile_marts(source.read(SALES_FACT), target)


def load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the current row counts of staging and the seven warehouse tables."""
    return Lake(spark, data_dir).row_counts([STAGING, *SNOWFLAKE])
