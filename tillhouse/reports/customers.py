"""Customer reports: RFM scores, cohort retention and sales by pet type."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.functions.measures import (
    money_sum,
    rollup_aggregates,
    to_cents,
    aggregate_sales,
)
from tillhouse.marts.inputs import MartInputs
from tillhouse.operators.lookup import lookup_join
from tillhouse.operators.ordering import with_running_sums
from tillhouse.runtime.scratch import materialize_with_count
from tillhouse.schema.warehouse import CUSTOMER, CUSTOMER_PET, SALES_FACT
from tillhouse.sources.lake import Lake
from tillhouse.sources.storage import Storage

SCORE_LEVELS = 5


def customer_totals(sales: DataFrame) -> DataFrame:
    """Return the last sale date, order count and total spend of each customer with sales."""
    return sales.groupBy("customer_id").agg(
        F.max("sale_date").alias("last_sale_date"),
        F.count("*").alias("orders_count"),
        money_sum("total_price").alias("total_purchase_amount"),
    )


def score_customers(sales: DataFrame) -> DataFrame:
    """Assign exact RFM quintile scores based on the share of customers with a lower value.

    Each measure needs only four thresholds. These are computed from its histogram, which avoids
    sorting the customers.
    """
    customers, customer_count = materialize_with_count(
        customer_totals(sales), "customer-totals"
    )
    measures = {
        "recency_score": F.unix_date("last_sale_date"),
        "frequency_score": F.col("orders_count"),
        "monetary_score": to_cents("total_purchase_amount"),
    }
    thresholds = _compute_score_thresholds(
        customers, customer_count, list(measures.values())
    )
    for index, (score_col, measure) in enumerate(measures.items()):
        exceeded = (
            (measure > threshold).cast("int") for threshold in thresholds.get(index, [])
        )
        customers = customers.withColumn(score_col, sum(exceeded, F.lit(1)))
    return customers


def retention_by_cohort(sales: DataFrame) -> DataFrame:
    """Return active customers, revenue and retention by cohort and months since first purchase.

    Sales are pre-aggregated by customer and month, so the number of months bounds the partition
    size of both windows.
    """
    cohort_month = F.min("month").over(Window.partitionBy("customer_id"))
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    return (
        aggregate_sales(
            sales, "customer_id", F.trunc("sale_date", "month").alias("month")
        )
        .withColumn("cohort_month", cohort_month)
        .withColumn(
            "months_since", F.months_between("month", "cohort_month").cast("int")
        )
        .groupBy("cohort_month", "months_since")
        .agg(
            F.count("*").alias("active_customers"),
            money_sum("total_revenue").alias("total_revenue"),
        )
        .select(
            "cohort_month",
            "months_since",
            cohort_size.alias("cohort_customers"),
            "active_customers",
            "total_revenue",
            (F.col("active_customers") / cohort_size).alias("retention"),
        )
    )


def sales_by_pet_and_category(warehouse: Storage) -> DataFrame:
    """Aggregate sales by pet type and product category, pre-aggregating between joins."""
    inputs = MartInputs(warehouse)
    customers = warehouse.read(CUSTOMER).selectExpr(
        "id AS customer_id", "customer_pet_id"
    )
    pets = warehouse.read(CUSTOMER_PET).selectExpr(
        "id AS customer_pet_id", "type AS pet_type"
    )
    sales = lookup_join(
        inputs.sales.select(
            "customer_id", "product_id", "sale_quantity", "total_price"
        ),
        inputs.products.select("product_id", "product_category"),
    )
    pet_totals = (
        aggregate_sales(sales, "customer_id", "product_category")
        .join(customers, "customer_id")
        .groupBy("customer_pet_id", "product_category")
        .agg(*rollup_aggregates(), F.count("*").alias("customers_count"))
    )
    pet_type_revenue = (
        F.sum("total_revenue").over(Window.partitionBy("pet_type")).cast("double")
    )
    return (
        pet_totals.join(pets, "customer_pet_id", "left")
        .groupBy("pet_type", "product_category")
        .agg(*rollup_aggregates(), F.sum("customers_count").alias("customers_count"))
        .withColumn("revenue_share", F.try_divide("total_revenue", pet_type_revenue))
        .drop("total_items_sold")
    )


def customer_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every buying customer from 1 to 5 on recency, frequency and spending.

    Higher is better and equal values score alike, so a campaign can pick, say, those who used to
    spend much but have not come for long.
    """
    return score_customers(Lake(spark, data_dir).read(SALES_FACT))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly retention and revenue for cohorts defined by first-purchase month."""
    return retention_by_cohort(Lake(spark, data_dir).read(SALES_FACT))


def pet_category_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report sales by pet type and product category. Customers with no pet have a null pet type."""
    return sales_by_pet_and_category(Lake(spark, data_dir))


def _compute_score_thresholds(
    customers: DataFrame, customer_count: int, measures: list[Column]
) -> dict[int, list[int]]:
    """Map each measure's index to the inclusive upper bounds of all scores except the highest."""
    values = customers.select(
        F.posexplode(F.array(*measures)).alias("position", "value")
    )
    histogram = with_running_sums(
        values.groupBy("position", "value").count(),
        ["value"],
        {"up_to": "count"},
        ["position"],
    )
    thresholds = (
        F.min(
            F.when(
                SCORE_LEVELS * F.col("up_to") >= level * customer_count, F.col("value")
            )
        )
        for level in range(1, SCORE_LEVELS)
    )
    return dict(histogram.groupBy("position").agg(F.array(*thresholds)).collect())
