"""Row-level staging checks for incomplete rows, duplicates, join fan-out and id conflicts."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.cleaning import all_not_null, trim_to_null
from tillhouse.functions.measures import MONEY_TYPE, money_sum
from tillhouse.operators.frames import union_all, fill_missing_labels
from tillhouse.plans.fact import FINGERPRINTED_SALE
from tillhouse.plans.fingerprints import fingerprint
from tillhouse.plans.staging import (
    IS_COMPLETE,
    select_complete_rows,
    read_staging,
    typed_rows,
)
from tillhouse.runtime.scratch import materialize_with_metrics
from tillhouse.schema.members import (
    ALL_DIMENSIONS,
    CUSTOMERS,
    PETS,
    PRODUCTS,
    SELLERS,
    DimensionSpec,
)

log = logging.getLogger(__name__)


def load_outcomes(staging: DataFrame) -> DataFrame:
    """Aggregate row counts and revenue by load outcome.

    The outcome is the first dimension with a missing required field, `sale` if only sale fields
    are missing, or `loaded` if the row is complete.
    """
    dimension_cases = " ".join(
        f"WHEN NOT {all_not_null(dim.required)} THEN '{dim.name}'"
        for dim in ALL_DIMENSIONS
    )
    outcome = (
        f"CASE {dimension_cases} WHEN NOT {IS_COMPLETE} THEN 'sale' ELSE 'loaded' END"
    )
    report = (
        typed_rows(staging)
        .groupBy(F.expr(outcome).alias("outcome"))
        .agg(
            F.count("*").alias("row_count"),
            money_sum("sale_total_price").alias("total_revenue"),
        )
    )
    outcomes = [*(dim.name for dim in ALL_DIMENSIONS), "sale", "loaded"]
    return fill_missing_labels(report, "outcome", outcomes)


def repeated_sales(staging: DataFrame) -> DataFrame:
    """Find duplicates among complete rows by comparing all typed values.

    Dimension members are compared by 128-bit fingerprint to avoid shuffling their text columns.
    """
    label_cols = ["customer_email", "store_name", "product_name"]
    sales = select_complete_rows(staging).selectExpr(*FINGERPRINTED_SALE, *label_cols)
    return (
        sales.groupBy(*sales.columns)
        .agg(F.count("*").alias("copies"))
        .filter("copies > 1")
        .selectExpr(
            "sale_date",
            *label_cols,
            "sale_quantity",
            "total_price AS sale_total_price",
            "copies",
            f"CAST(total_price * (copies - 1) AS {MONEY_TYPE}) AS surplus_revenue",
        )
    )


def pet_fanout(staging: DataFrame) -> DataFrame:
    """Compare each duplicated pet's actual sales with the totals inflated by join fan-out.

    Inflated totals grow quadratically with a pet's row count and are null on overflow.
    """
    pet_row_count = F.col("pet_rows")
    return (
        typed_rows(staging)
        .filter(all_not_null(PETS.required))
        .withColumn(
            "loaded_price", F.when(F.expr(IS_COMPLETE), F.col("sale_total_price"))
        )
        .groupBy(
            *(F.col(source).alias(target) for target, source in PETS.attributes.items())
        )
        .agg(
            F.count("*").alias("pet_rows"),
            F.count("loaded_price").alias("true_sales"),
            F.coalesce(money_sum("loaded_price"), F.lit(0)).alias("true_revenue"),
        )
        .filter(pet_row_count > 1)
        .withColumn("inflated_sales", F.try_multiply("true_sales", pet_row_count))
        .withColumn(
            "inflated_revenue",
            (F.col("true_revenue") * pet_row_count).try_cast(MONEY_TYPE),
        )
    )


def find_source_id_conflicts(staging: DataFrame, dim: DimensionSpec) -> DataFrame:
    """Return the source ids that map to more than one distinct member of a dimension."""
    source_id = f"{trim_to_null(f'sale_{dim.name}_id')} AS source_id"
    return (
        select_complete_rows(staging, dim.natural_key, keep=[source_id])
        .filter("source_id IS NOT NULL")
        .groupBy("source_id", *map(F.expr, fingerprint(dim)))
        .count()
        .groupBy("source_id")
        .agg(F.count("*").alias("members"), F.sum("count").alias("row_count"))
        .filter("members > 1")
        .selectExpr(f"'{dim.name}' AS kind", "*")
    )


def dq_unresolved_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the rows and revenue dropped by each key lookup between staging and the fact table.

    Each row is counted once, under its first incomplete dimension, so the counts sum to the staging
    row count and the `loaded` outcome matches the fact table.
    """
    return load_outcomes(read_staging(spark, data_dir))


def dq_repeated_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """List duplicate sales in staging and the amount by which they overstate revenue.

    The load does not deduplicate sales, because two identical sales can both be valid. This check
    ignores source ids, padding, and number and date formatting when comparing rows.
    """
    return repeated_sales(read_staging(spark, data_dir))


def dq_pet_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, per pet, how much sales and revenue are inflated if pets are not deduplicated.

    Values that overflow their column type are null, and a warning logs the number of affected pets.
    The inflated value can still be derived as `pet_rows` times the actual value.
    """
    report, metrics = materialize_with_metrics(
        pet_fanout(read_staging(spark, data_dir)),
        "pet-fanout",
        F.expr(
            "count_if(inflated_sales IS NULL OR inflated_revenue IS NULL) AS overflows"
        ),
    )
    if metrics["overflows"]:
        log.warning(
            "the inflated figures of %d pets are too large to show",
            metrics["overflows"],
        )
    return report


def dq_source_id_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List ambiguous customer, seller and product source ids, which cannot be used as keys."""
    staging = read_staging(spark, data_dir)
    return union_all(
        find_source_id_conflicts(staging, dim) for dim in (CUSTOMERS, SELLERS, PRODUCTS)
    )
