"""Single-pass estimates over raw staging data, used to size a load before running it.

Each task aggregates its rows into a sketch of bounded size. Sketches are merged in two stages, so
each task receives only a small fraction of them, regardless of the number of scan tasks.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.cleaning import all_not_null, trim_to_null
from tillhouse.functions.measures import DISTINCT_SKETCH_BITS
from tillhouse.operators.frames import fill_missing_labels
from tillhouse.plans.staging import read_staging, typed_rows
from tillhouse.schema.members import ALL_DIMENSIONS, DimensionSpec

MERGE_GROUPS = 512

# With this many counters, the frequent-items sketch error is below 0.05% of the total row count.
TRACKED_NAMES = 6_000
MAX_COUNT_ERROR = 0.0005


def estimate_dimension_sizes(staging: DataFrame) -> DataFrame:
    """For each dimension, count rows with all required fields and estimate its cardinality."""
    stack_args = ", ".join(
        f"'{dim.name}', {_hash_if_complete(dim)}" for dim in ALL_DIMENSIONS
    )
    sizes = (
        typed_rows(staging)
        .selectExpr(f"stack({len(ALL_DIMENSIONS)}, {stack_args}) AS (kind, member)")
        .select("*", _merge_group())
        .groupBy("kind", "merge_group")
        .agg(
            F.count("member").alias("rows"),
            F.hll_sketch_agg("member", DISTINCT_SKETCH_BITS).alias("sketch"),
        )
        .groupBy("kind")
        .agg(
            F.sum("rows").alias("row_count"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("estimated_members"),
        )
    )
    return fill_missing_labels(sizes, "kind", [dim.name for dim in ALL_DIMENSIONS])


def frequent_product_names(staging: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Return every product name that accounts for at least `min_share` of the rows with a name.

    Names slightly below the threshold may also be included because of sketch error.
    """
    if min_share <= MAX_COUNT_ERROR:
        raise ValueError(
            f"shares up to {MAX_COUNT_ERROR} are within the sketch's error"
        )
    threshold = min_share - MAX_COUNT_ERROR
    partial_sketch = F.expr(f"approx_top_k_accumulate(name, {TRACKED_NAMES})")
    merged_sketch = F.expr(f"approx_top_k_combine(sketch, {TRACKED_NAMES})")
    most_frequent = F.expr(f"approx_top_k_estimate(sketch, {math.ceil(1 / threshold)})")
    return (
        staging.selectExpr(f"{trim_to_null('product_name')} AS name")
        .filter("name IS NOT NULL")
        .select("*", _merge_group())
        .groupBy("merge_group")
        .agg(F.count("*").alias("rows"), partial_sketch.alias("sketch"))
        # Group by a constant: a global aggregate would try to merge zero sketches on empty input.
        .groupBy(F.lit(True))
        .agg(F.sum("rows").alias("total_rows"), merged_sketch.alias("sketch"))
        .select(F.inline(most_frequent), "total_rows")
        .filter(F.col("count") >= threshold * F.col("total_rows"))
        .selectExpr("item AS product_name", "count AS estimated_rows", "total_rows")
    )


def approx_dimension_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of rows to be loaded into each dimension, to within about 1%."""
    return estimate_dimension_sizes(read_staging(spark, data_dir))


def approx_frequent_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find product names that account for at least 0.5% of an extract."""
    return frequent_product_names(read_staging(spark, data_dir))


def _merge_group() -> Column:
    return (F.spark_partition_id() % MERGE_GROUPS).alias("merge_group")


def _hash_if_complete(dim: DimensionSpec) -> str:
    return f"if({all_not_null(dim.required)}, xxhash64({', '.join(dim.natural_key)}), NULL)"
