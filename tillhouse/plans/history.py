"""Customer history as an SCD Type 2 dimension: one row per version, with its validity period."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.plans.staging import select_complete_rows, read_staging
from tillhouse.schema.members import CUSTOMERS

STATE_COLUMNS = ("first_name", "last_name", "age", "country", "postal_code")


def build_customer_history(staging: DataFrame) -> DataFrame:
    """Derive customer versions from raw staging rows, using the email address as the business key.

    Conflicts on the same day resolve to the maximum attribute struct. That leaves one row per email
    and day before the window, so even a placeholder email shared by millions of rows has a window
    partition bounded by the number of days.
    """
    attributes = F.struct(
        *(F.col(f"customer_{column}").alias(column) for column in STATE_COLUMNS)
    )
    customer_window = Window.partitionBy("email").orderBy("valid_from")
    return (
        select_complete_rows(staging, [*CUSTOMERS.natural_key, "sale_date"])
        .withColumnsRenamed({"customer_email": "email", "sale_date": "valid_from"})
        .filter(F.col("email").contains("@"))
        .groupBy("email", "valid_from")
        .agg(F.max(attributes).alias("state"))
        .withColumn(
            "changed", ~F.col("state").eqNullSafe(F.lag("state").over(customer_window))
        )
        .filter("changed")
        .withColumn("valid_to", F.lead("valid_from").over(customer_window))
        .select("email", "valid_from", "valid_to", "state.*")
    )


def customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each staged customer's versions. `valid_to` is exclusive, and null if current."""
    return build_customer_history(read_staging(spark, data_dir))
