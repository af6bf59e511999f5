"""Sales measures whose partial aggregates can be combined without loss of precision."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MONEY_TYPE = "decimal(18,2)"

# Names and types of the measure columns returned by `aggregate_sales`.
TOTALS_SCHEMA = {
    "total_revenue": MONEY_TYPE,
    "orders_count": "bigint",
    "total_items_sold": "bigint",
}

# A HyperLogLog sketch with 2^14 registers has a standard error of about 0.8%.
DISTINCT_SKETCH_BITS = 14


def to_cents(amount_col: str) -> Column:
    """Convert an amount with two decimal places to integer cents."""
    return (F.col(amount_col) * 100).cast("bigint")


def from_cents(cents: Column, sql_type: str = MONEY_TYPE) -> Column:
    """Convert integer cents back to a decimal amount."""
    return (cents * Decimal("0.01")).cast(sql_type)


def money_sum(amount_col: str) -> Column:
    """Return the exact sum of an amount column with two decimal places.

    Summing integer cents keeps the aggregation buffer a primitive long. Spark's built-in decimal
    sum widens past 18 digits and takes about 50% longer.
    """
    return from_cents(F.sum(to_cents(amount_col)))


def money_average(total: Column | str, count: Column | str) -> Column:
    """Return the mean amount, rounded to six places then two, like a decimal `avg` cast to money."""
    return F.round(F.try_divide(total, count), 6).cast(MONEY_TYPE)


def quantity_average(total: str, count: str) -> Column:
    """Return the mean of integer quantities, rounded once to two decimal places."""
    return F.try_divide(F.col(total).cast("decimal(19,0)"), count).cast("decimal(18,2)")


def varies(value: Column | str) -> Column:
    """Check whether a column is non-constant, without the rounding error of a variance test."""
    return F.min(value) < F.max(value)


def correlation(x: str, y: str) -> Column:
    """Return the Pearson correlation of two non-null columns, or null if either is constant."""
    coefficient = F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
    return F.when(varies(x) & varies(y), coefficient)


def aggregate_sales(sales_df: DataFrame, *keys: str | Column) -> DataFrame:
    """Aggregate fact rows by key into `total_revenue`, `orders_count` and `total_items_sold`."""
    return sales_df.groupBy(*keys).agg(
        money_sum("total_price").alias("total_revenue"),
        F.count("*").alias("orders_count"),
        F.sum("sale_quantity").alias("total_items_sold"),
    )


def rollup_aggregates() -> list[Column]:
    """Return the aggregate expressions that roll up the output of `aggregate_sales`."""
    return [
        money_sum("total_revenue").alias("total_revenue"),
        F.sum("orders_count").alias("orders_count"),
        F.sum("total_items_sold").alias("total_items_sold"),
    ]


def roll_up(totals_df: DataFrame, *keys: str | Column) -> DataFrame:
    """Roll up the output of `aggregate_sales` to a coarser grain."""
    return totals_df.groupBy(*keys).agg(*rollup_aggregates())


def avg_order_value() -> Column:
    """Compute the average order value from the output of `aggregate_sales`."""
    return money_average("total_revenue", "orders_count").alias("avg_check")
