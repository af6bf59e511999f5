"""Feature vectors for Spark ML estimators."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_features(df: DataFrame, features: Iterable[Column]) -> DataFrame:
    """Assemble the given expressions into a `features` vector column."""
    return df.withColumn("features", array_to_vector(F.array(*features)))
