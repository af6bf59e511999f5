"""Store reports: subtotals by location, trailing revenue, active customers and sale percentiles."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.functions.measures import (
    DISTINCT_SKETCH_BITS,
    from_cents,
    rollup_aggregates,
    to_cents,
    aggregate_sales,
)
from tillhouse.marts.inputs import Grain, MartInputs
from tillhouse.operators.lookup import lookup_join
from tillhouse.operators.ordering import with_running_sums
from tillhouse.runtime.scratch import materialize
from tillhouse.runtime.session import fits_broadcast, shuffle_partitions
from tillhouse.schema.warehouse import SALES_FACT
from tillhouse.sources.lake import Lake

LOCATION_HIERARCHY = ("store_country", "store_city", "store_id")

# Subtotal keys: every prefix of `LOCATION_HIERARCHY`, with and without the year.
GROUPING_SETS = [
    [*year, *LOCATION_HIERARCHY[:depth]]
    for year in ([], ["year"])
    for depth in range(len(LOCATION_HIERARCHY) + 1)
]

PERCENTILES = (50, 90, 99)

# Number of intermediate groups per country and month in the two-stage sketch merge.
SKETCH_GROUPS = 64


def subtotals_by_location(sales: DataFrame, stores: DataFrame) -> DataFrame:
    """Aggregate sales and count distinct customers at four location levels, per year and overall.

    Amounts are pre-aggregated by store and year during the scan. Customer counts use only the key
    columns, deduplicated by customer, store and year, which also limits skew from large customers.
    Flagging a customer's first row in each group turns every distinct count into a sum, so only one
    row per store and year is expanded into the eight grouping sets.
    """
    year = F.year("sale_date").alias("year")
    locations = stores.select(*LOCATION_HIERARCHY)
    totals = aggregate_sales(sales, "store_id", year).join(locations, "store_id")
    visits = _partition_visits_by_customer(
        sales.select("store_id", "customer_id", year), locations
    )
    first_row_flags = {
        _customers_column(keys): _is_first_in_group(keys) for keys in GROUPING_SETS
    }
    customer_count = F.coalesce(
        *(
            F.when(_is_level(keys), F.sum(_customers_column(keys)))
            for keys in GROUPING_SETS
        )
    )
    grain = (
        F.when(F.isnotnull("store_id"), "store")
        .when(F.isnotnull("store_city"), "city")
        .when(F.isnotnull("store_country"), "country")
        .otherwise("total")
    )
    return (
        visits.withColumns(first_row_flags)
        .unionByName(totals, allowMissingColumns=True)
        .groupBy("year", *LOCATION_HIERARCHY)
        .agg(
            *rollup_aggregates(),
            *(F.count_if(flag).alias(flag) for flag in first_row_flags),
        )
        .groupingSets(GROUPING_SETS, "year", *LOCATION_HIERARCHY)
        .agg(*rollup_aggregates(), customer_count.alias("customers_count"))
        .select(grain.alias("grain"), "*")
    )


def trailing_revenue(sales: DataFrame) -> DataFrame:
    """Return 7-day and 28-day trailing revenue for every day from a store's first to last sale.

    Sales are pre-aggregated by store and day, so the number of days bounds the window partitions.
    Each row is then exploded to fill the date gap up to the next day with sales.
    """
    window = Window.partitionBy("store_id").orderBy("sale_date")
    gap_days = F.coalesce(
        F.datediff(F.lead("sale_date").over(window), "sale_date") - 1, F.lit(0)
    )
    has_sales = F.col("offset") == 0

    def sum_trailing_revenue(days: int) -> Column:
        prior_cumulative_cents = F.lag("cents_so_far", days, 0).over(window)
        return from_cents(F.col("cents_so_far") - prior_cumulative_cents)

    return (
        aggregate_sales(sales, "store_id", "sale_date")
        .withColumn("idle_after", gap_days)
        .withColumn("offset", F.explode(F.sequence(F.lit(0), "idle_after")))
        .select(
            "store_id",
            F.date_add("sale_date", "offset").alias("sale_date"),
            F.when(has_sales, F.col("total_revenue"))
            .otherwise(0)
            .alias("total_revenue"),
            F.when(has_sales, F.col("orders_count")).otherwise(0).alias("orders_count"),
        )
        .withColumn("cents_so_far", F.sum(to_cents("total_revenue")).over(window))
        .withColumns(
            {
                "revenue_7d": sum_trailing_revenue(7),
                "revenue_28d": sum_trailing_revenue(28),
            }
        )
        .drop("cents_so_far")
    )


def active_customers(sales: DataFrame, stores: DataFrame) -> DataFrame:
    """Estimate distinct customers per country by month, year and overall using HLL sketches."""
    keys = ["store_country", "year", "month"]
    sales_with_month = sales.selectExpr("store_id", "customer_id", *Grain.MONTH.value)
    sketch = F.hll_sketch_agg("customer_id", DISTINCT_SKETCH_BITS)
    return (
        lookup_join(sales_with_month, stores.select("store_id", "store_country"))
        .withColumn("group", F.spark_partition_id() % SKETCH_GROUPS)
        .groupBy(*keys, "group")
        .agg(F.count("*").alias("orders_count"), sketch.alias("sketch"))
        .groupingSets([keys, keys[:2], keys[:1]], *keys)
        .agg(
            F.sum("orders_count").alias("orders_count"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias(
                "estimated_customers"
            ),
        )
    )


def sale_percentiles(sales: DataFrame) -> DataFrame:
    """Return sale value percentiles per store, computed from a cumulative histogram.

    The percentiles are exact, and no step requires all of a store's rows in a single task.
    """
    histogram = sales.groupBy("store_id", "total_price").count()
    ranked = with_running_sums(
        histogram, ["total_price"], {"reached": "count"}, ["store_id"]
    )
    ranked = materialize(ranked, "ranked-values")
    order_counts = ranked.groupBy("store_id").agg(F.sum("count").alias("orders_count"))
    percentiles = (
        F.expr(
            f"min(total_price) FILTER (WHERE 100 * reached >= {p} * orders_count) AS check_p{p}"
        )
        for p in PERCENTILES
    )
    return (
        lookup_join(ranked, order_counts)
        .groupBy("store_id", "orders_count")
        .agg(*percentiles)
    )


def store_sales_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report sales and distinct customers by country, city and store, per year and overall."""
    inputs = MartInputs(Lake(spark, data_dir))
    return subtotals_by_location(inputs.sales, inputs.stores)


def store_rolling_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each store's daily revenue with trailing totals, including days without sales."""
    return trailing_revenue(Lake(spark, data_dir).read(SALES_FACT))


def approx_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct active customers per store country, by month, by year and overall."""
    inputs = MartInputs(Lake(spark, data_dir))
    return active_customers(inputs.sales, inputs.stores)


def approx_check_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each store's median and upper percentiles of sale value."""
    return sale_percentiles(Lake(spark, data_dir).read(SALES_FACT))


def _partition_visits_by_customer(sales: DataFrame, locations: DataFrame) -> DataFrame:
    """Deduplicate `sales`, add store locations and repartition by customer.

    If `locations` can be broadcast, it is joined after repartitioning to avoid shuffling location
    names. The explicit partition count stops Spark from coalescing partitions of these narrow rows,
    which would lead to large sorts.
    """
    visits = sales.distinct()
    num_partitions = shuffle_partitions(sales.sparkSession)
    if fits_broadcast(locations):
        return lookup_join(visits.repartition(num_partitions, "customer_id"), locations)
    return lookup_join(visits, locations, like=sales).repartition(
        num_partitions, "customer_id"
    )


def _customers_column(grouping_set: list[str]) -> str:
    return "_".join(["customers", *grouping_set])


def _is_first_in_group(grouping_set: list[str]) -> Column:
    """Flag a customer's first row in each group. All eight grouping sets share two sorts."""
    order_cols = (
        ["year", *LOCATION_HIERARCHY] if "year" in grouping_set else LOCATION_HIERARCHY
    )
    window = Window.partitionBy("customer_id").orderBy(*order_cols)
    key_changes = (
        ~F.col(key).eqNullSafe(F.lag(key).over(window)) for key in grouping_set
    )
    return reduce(or_, key_changes, F.row_number().over(window) == 1)


def _is_level(grouping_set: list[str]) -> Column:
    """Match rows of `grouping_set` by grouping id, a bitmask with a 1 for each rolled-up key."""
    bits = "".join(
        "0" if key in grouping_set else "1" for key in ("year", *LOCATION_HIERARCHY)
    )
    return F.grouping_id() == int(bits, 2)
