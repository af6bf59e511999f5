"""Product and category reports: top sellers, growth, ABC analysis and stock expiry risk."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.functions.measures import MONEY_TYPE, roll_up, aggregate_sales
from tillhouse.marts.inputs import MartInputs
from tillhouse.operators.ordering import with_running_sums
from tillhouse.runtime.scratch import materialize, materialize_with_metrics
from tillhouse.runtime.session import fits_broadcast
from tillhouse.schema.warehouse import PRODUCT, SALES_FACT
from tillhouse.sources.lake import Lake

# A product qualifies for a class if higher-ranked products total less than this percent of revenue.
CLASS_A_PERCENT = 80
CLASS_B_PERCENT = 95

DEFAULT_STOCK_DATE = date(2023, 10, 1)
SALES_RATE_WINDOW_DAYS = 90


def top_products_by_quarter(
    sales: DataFrame, products: DataFrame, k: int = 10
) -> DataFrame:
    """Return the top `k` products by units sold per category and quarter.

    Spark applies the limit on `place` in each task before the shuffle, so window partition size
    does not depend on category size.
    """
    year = F.year("sale_date").alias("year")
    quarter = F.quarter("sale_date").alias("quarter")
    rank_window = Window.partitionBy("year", "quarter", "product_category").orderBy(
        F.desc("total_items_sold"), F.desc("total_revenue"), "product_id"
    )
    return (
        aggregate_sales(sales, "product_id", year, quarter)
        .join(products, "product_id")
        .select(
            "year",
            "quarter",
            "product_category",
            F.row_number().over(rank_window).alias("place"),
            "product_id",
            "product_name",
            F.col("total_items_sold").alias("total_units_sold"),
            "total_revenue",
        )
        .filter(F.col("place") <= k)
    )


def monthly_growth(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Return revenue and growth rates per category for every month in the sales date range."""
    monthly_totals = category_totals_by(sales, products, F.trunc("sale_date", "month"))
    all_months = monthly_totals.agg(
        F.expr("sequence(min(period), max(period), INTERVAL 1 MONTH)")
    )
    gap_filled = (
        monthly_totals.select("product_category")
        .distinct()
        .withColumn("periods", all_months.scalar())
        .select("product_category", F.explode("periods").alias("period"))
        .join(monthly_totals, ["product_category", "period"], "left")
        .fillna(0, ["total_revenue"])
    )
    revenue = F.col("total_revenue")
    category_window = Window.partitionBy("product_category").orderBy("period")
    ytd_window = Window.partitionBy("product_category", F.year("period")).orderBy(
        "period"
    )

    def compute_growth(lag_months: int) -> Column:
        prior_revenue = F.lag(revenue, lag_months).over(category_window)
        return F.when(
            prior_revenue > 0, (revenue - prior_revenue) / prior_revenue.cast("double")
        )

    return gap_filled.select(
        "product_category",
        F.year("period").alias("year"),
        F.month("period").alias("month"),
        revenue,
        F.sum(revenue).over(ytd_window).cast(MONEY_TYPE).alias("year_to_date_revenue"),
        compute_growth(1).alias("month_growth"),
        compute_growth(12).alias("year_growth"),
    )


def category_totals_by(
    sales: DataFrame, products: DataFrame, period: Column
) -> DataFrame:
    """Aggregate sales by `product_category` and calendar `period` and materialize the small result.

    If `products` is too large to broadcast, sales are pre-aggregated before the shuffle join.
    """
    categories = products.select("product_id", "product_category")
    sales = sales.withColumn("period", period)
    if fits_broadcast(categories):
        totals = aggregate_sales(
            sales.join(categories, "product_id"), "product_category", "period"
        )
    else:
        product_sales = aggregate_sales(sales, "product_id", "period")
        totals = roll_up(
            product_sales.join(categories, "product_id"), "product_category", "period"
        )
    return materialize(totals, "category-totals")


def classify_by_revenue(sales: DataFrame) -> DataFrame:
    """Rank products with positive revenue and assign ABC classes by cumulative revenue share."""
    revenue = F.col("total_revenue")
    totals = (
        aggregate_sales(sales, "product_id")
        .filter(revenue > 0)
        .select("product_id", revenue)
    )
    totals, metrics = materialize_with_metrics(
        totals, "earners", F.sum(revenue).alias("whole")
    )
    grand_total = F.lit(metrics["whole"] or 0)
    ranked = with_running_sums(
        totals, [revenue.desc(), "product_id"], {"place": F.lit(1), "up_to": revenue}
    )
    preceding_revenue = F.col("up_to") - revenue
    abc_class = (
        F.when(100 * preceding_revenue < CLASS_A_PERCENT * grand_total, "A")
        .when(100 * preceding_revenue < CLASS_B_PERCENT * grand_total, "B")
        .otherwise("C")
    )
    return ranked.select(
        "product_id",
        revenue,
        "place",
        F.col("up_to").cast(MONEY_TYPE).alias("cumulative_revenue"),
        abc_class.alias("abc_class"),
    )


def stock_at_risk(products: DataFrame, sales: DataFrame, on: date) -> DataFrame:
    """Return the stock projected to remain unsold at expiry.

    The projection uses the sales rate over the `SALES_RATE_WINDOW_DAYS` days before `on`.
    """
    sale_date = F.col("sale_date")
    recent_sales = (
        sales.filter(
            (sale_date >= on - timedelta(days=SALES_RATE_WINDOW_DAYS))
            & (sale_date < on)
        )
        .groupBy("product_id")
        .agg(F.sum("sale_quantity").alias("units"))
    )
    expected_units = F.expr(f"recent_units * days_left DIV {SALES_RATE_WINDOW_DAYS}")
    stock = products.selectExpr(
        "id AS product_id",
        "name AS product_name",
        "available_quantity",
        "price",
        "expiry_date",
    )
    return (
        stock.join(recent_sales, "product_id", "left")
        .withColumn("recent_units", F.greatest("units", F.lit(0)))
        .withColumn(
            "days_left", F.greatest(F.datediff("expiry_date", F.lit(on)), F.lit(0))
        )
        .withColumn("units_at_risk", F.col("available_quantity") - expected_units)
        .filter("units_at_risk > 0")
        .withColumn(
            "value_at_risk", (F.col("units_at_risk") * F.col("price")).cast(MONEY_TYPE)
        )
        .drop("price", "expiry_date", "units")
    )


def top_products_per_category_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the ten best-selling products of each category in each quarter."""
    inputs = MartInputs(Lake(spark, data_dir))
    return top_products_by_quarter(inputs.sales, inputs.products)


def category_monthly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report gap-filled monthly revenue per category, with growth rates and year-to-date totals.

    Growth is month-over-month and year-over-year. It is null if the comparison month precedes the
    first sale or has zero or negative revenue.
    """
    inputs = MartInputs(Lake(spark, data_dir))
    return monthly_growth(inputs.sales, inputs.products)


def product_abc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank products by revenue and classify them as A, B or C.

    Class A covers the few products that generate the first 80% of revenue and need the tightest
    stock control. Class B extends to 95%. Products with zero or negative net revenue are excluded.
    """
    return classify_by_revenue(Lake(spark, data_dir).read(SALES_FACT))


def stock_expiry_risk(
    spark: SparkSession, data_dir: str, on: date = DEFAULT_STOCK_DATE
) -> DataFrame:
    """Report the quantity and value of stock projected to expire unsold."""
    lake = Lake(spark, data_dir)
    return stock_at_risk(lake.read(PRODUCT), lake.read(SALES_FACT), on)
