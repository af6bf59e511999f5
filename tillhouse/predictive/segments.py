"""Customer segmentation using k-means on recency, frequency and monetary value (RFM)."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.measures import varies
from tillhouse.predictive.features import with_features
from tillhouse.reports.customers import customer_totals
from tillhouse.runtime.scratch import materialize
from tillhouse.schema.warehouse import SALES_FACT
from tillhouse.sources.lake import Lake

NUM_SEGMENTS = 5

# Log-transform counts and amounts so that a few trade customers do not dominate the clusters.
CLUSTERING_FEATURES = (
    "recency_days",
    "ln(orders_count)",
    "log1p(greatest(total_purchase_amount, 0))",
)


def segment_customers(
    sales: DataFrame, num_segments: int = NUM_SEGMENTS, seed: int = 0
) -> DataFrame:
    """Assign every buying customer to the nearest of `segments` centres in standardised space."""
    totals = materialize(customer_totals(sales), "customer-totals")
    customer_count, max_sale_date = totals.agg(
        F.count("*"), F.max("last_sale_date")
    ).first()
    customers = totals.select(
        "customer_id",
        F.datediff(F.lit(max_sale_date), "last_sale_date").alias("recency_days"),
        "orders_count",
        "total_purchase_amount",
    )
    if customer_count < 2:
        return customers.selectExpr("*", "0 AS segment")

    features_df = with_features(
        customers, _standardise(customers, [*map(F.expr, CLUSTERING_FEATURES)])
    )
    model = KMeans(
        k=num_segments, seed=seed, maxIter=40, tol=0.01, predictionCol="segment"
    ).fit(features_df)
    return model.transform(features_df).drop("features")


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers with purchases into five segments. Segment ids are arbitrary labels."""
    return segment_customers(Lake(spark, data_dir).read(SALES_FACT))


def _standardise(df: DataFrame, features: list[Column]) -> list[Column]:
    """Scale each feature to zero mean and unit variance over `df`. Constant features become 0."""
    scaling_params = df.agg(
        *(
            F.array(F.avg(x), F.when(varies(x), 1 / F.stddev_pop(x)).otherwise(0))
            for x in features
        )
    ).first()
    return [
        (feature - mean) * scale
        for feature, (mean, scale) in zip(features, scaling_params)
    ]
