"""Prediction of which existing customers will buy again in the next quarter.

A logistic regression is trained on the last quarter before the cutoff, with features as of the
start of that quarter and purchases during it as labels. Customers are then scored as of the cutoff.
"""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.predictive.features import with_features
from tillhouse.runtime.scratch import materialize
from tillhouse.runtime.session import run_concurrently
from tillhouse.schema.warehouse import SALES_FACT
from tillhouse.sources.lake import Lake

DEFAULT_CUTOFF = date(2023, 7, 1)
HORIZON_MONTHS = 3

# A visit's weight in `recent_visits` decays by a factor of e over this many days.
MEMORY_DAYS = 90

FEATURES = (
    "idle_days / 365",
    "ln(idle_days)",
    "ln(tenure_days)",
    "ln(visits)",
    "log1p(recent_visits)",
    "log1p(idle_days * visits / tenure_days)",
)


def predict_repeat_purchases(sales: DataFrame, cutoff: date) -> DataFrame:
    """Return the predicted probability and actual outcome for each customer known at `cutoff`."""
    visits = sales.groupBy("customer_id", "sale_date").count()
    train_start, cutoff_date, horizon_end = (
        F.add_months(F.lit(cutoff), n * HORIZON_MONTHS) for n in (-1, 0, 1)
    )
    training_df, scoring_df = run_concurrently(
        sales.sparkSession,
        [
            partial(_build_customer_features, visits, train_start, cutoff_date),
            partial(_build_customer_features, visits, cutoff_date, horizon_end),
        ],
    )
    predictions = _fit_and_predict(training_df, scoring_df)
    return predictions.select(
        "customer_id", "past_orders", "bought_again", "probability"
    )


def repeat_purchase_model(
    spark: SparkSession, data_dir: str, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Predict repeat purchases in the quarter starting at `cutoff`, using only earlier sales."""
    return predict_repeat_purchases(Lake(spark, data_dir).read(SALES_FACT), cutoff)


def _build_customer_features(
    visits: DataFrame, moment: Column, end: Column
) -> DataFrame:
    """Build features from visits before `moment` and labels from visits in [`moment`, `end`)."""
    is_past = F.col("sale_date") < moment
    days_ago = F.when(is_past, F.datediff(moment, "sale_date"))
    customer_features = (
        visits.filter(F.col("sale_date") < end)
        .groupBy("customer_id")
        .agg(
            F.sum(F.when(is_past, F.col("count"))).alias("past_orders"),
            F.count(days_ago).alias("visits"),
            F.min(days_ago).alias("idle_days"),
            F.max(days_ago).alias("tenure_days"),
            F.sum(F.exp(-days_ago / MEMORY_DAYS)).alias("recent_visits"),
            F.bool_or(~is_past).alias("bought_again"),
        )
    )
    return materialize(customer_features.filter("visits > 0"), "profiles")


def _fit_and_predict(training_df: DataFrame, scoring_df: DataFrame) -> DataFrame:
    """Fit the model and add `probability`. Use the smoothed base rate if a class is missing."""
    num_examples, num_positives = training_df.selectExpr(
        "count(*)", "count_if(bought_again)"
    ).first()
    if num_positives in (0, num_examples):
        return scoring_df.withColumn(
            "probability", F.lit((num_positives + 1) / (num_examples + 2))
        )
    features = [F.expr(feature) for feature in FEATURES]
    labelled_df = with_features(training_df, features).selectExpr(
        "*", "double(bought_again) AS label"
    )
    model = LogisticRegression(regParam=0.001, tol=1e-4).fit(labelled_df)
    # Score with column expressions: the fitted model references its Spark session, which cannot
    # always be serialized to the executors.
    terms = (
        feature * float(weight) for feature, weight in zip(features, model.coefficients)
    )
    log_odds = sum(terms, F.lit(model.intercept))
    return scoring_df.withColumn("probability", 1 / (1 + F.exp(-log_odds)))
