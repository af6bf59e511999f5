"""Anomaly scoring for sales, to catch data entry errors before they reach reports.

Two signals are measured on a log scale: the absolute quantity, and the difference between the total
and quantity times list price. Each is compared with a baseline for the sale's product, store and
customer, so a trade customer's bulk order or a store's regular discount is not flagged.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.marts.inputs import MartInputs
from tillhouse.operators.lookup import lookup_join
from tillhouse.runtime.scratch import materialize, materialize_with_metrics
from tillhouse.runtime.session import run_concurrently
from tillhouse.sources.lake import Lake

CONTEXTS = ("product_id", "store_id", "customer_id")

# Shrinkage prior: with this many other sales, a context's mean and the global mean weigh equally.
PRIOR_SALES_COUNT = 20

# Floor on the standard deviation, so rounding is not flagged when all other values are exact.
MIN_SPREAD = 0.05

# Sales at least this many standard deviations from the baseline are flagged with a `reason`.
ANOMALY_THRESHOLD = 4

SIGNALS = ("quantity", "total")


def score_sales(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Add signed quantity and total scores to each sale; the larger magnitude is `anomaly_score`."""
    signals, global_stats = materialize_with_metrics(
        _with_signals(
            lookup_join(sales, products.select("product_id", "product_price"))
        ),
        "signals",
        *(
            F.array(F.avg(signal), F.stddev_pop(signal)).alias(signal)
            for signal in SIGNALS
        ),
    )
    context_stats = run_concurrently(
        sales.sparkSession,
        [partial(_aggregate_by_context, signals, key) for key in CONTEXTS],
    )
    scores = (
        _leave_one_out_deviation(signal, *global_stats[signal]).alias(f"{signal}_score")
        for signal in SIGNALS
    )
    reason = (
        F.when(F.col("anomaly_score") < ANOMALY_THRESHOLD, None)
        .when(F.abs("quantity_score") > F.abs("total_score"), "unusual_quantity")
        .when(F.col("total_score") > 0, "total_too_high")
        .otherwise("total_too_low")
    )
    return (
        lookup_join(signals, *context_stats)
        .select(*sales.columns, "product_price", *scores)
        .withColumn(
            "anomaly_score", F.greatest(F.abs("quantity_score"), F.abs("total_score"))
        )
        .withColumn("reason", reason)
    )


def sale_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every stored sale and flag anomalies with a `reason`."""
    inputs = MartInputs(Lake(spark, data_dir))
    return score_sales(inputs.sales, inputs.products)


def _with_signals(priced_sales: DataFrame) -> DataFrame:
    """Add the `SIGNALS` columns. `asinh` is log-like, but handles zero totals and refunds."""
    quantity = F.col("sale_quantity").cast("double")
    residual = F.asinh("total_price") - F.asinh(quantity * F.col("product_price"))
    return priced_sales.withColumns(
        {
            "quantity": F.asinh(F.abs(quantity)),
            "total": F.when(quantity < 0, -residual).otherwise(residual),
        }
    )


def _aggregate_by_context(signals: DataFrame, key: str) -> DataFrame:
    sums = (F.sum(signal).alias(f"{key}_{signal}") for signal in SIGNALS)
    return materialize(
        signals.groupBy(key).agg(F.count("*").alias(f"{key}_sales"), *sums), key
    )


def _leave_one_out_deviation(
    signal: str, mean: float | None, stddev: float | None
) -> Column:
    """Return a sale's z-score against the global mean adjusted by leave-one-out context effects."""
    value, mean = F.col(signal), mean or 0.0
    expected = F.lit(mean)
    for key in CONTEXTS:
        other_count = F.col(f"{key}_sales") - 1
        expected += (F.col(f"{key}_{signal}") - value - other_count * mean) / (
            other_count + PRIOR_SALES_COUNT
        )
    return (value - expected) / max(stddev or 0.0, MIN_SPREAD)
