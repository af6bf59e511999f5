"""Constraint checks on the warehouse tables and the incoming fact feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators.constraints import constraint_report, find_orphan_keys
from tillhouse.runtime.scratch import materialize
from tillhouse.schema.warehouse import FACT_FEED, SALES_FACT, SNOWFLAKE
from tillhouse.sources.lake import Lake


def find_key_conflicts(feed: DataFrame, fact: DataFrame) -> DataFrame:
    """Return the ids in `feed` that are null, duplicated, or already present in `fact`.

    The fact table is first filtered to the feed's ids with a semi join, which avoids shuffling it
    for a feed of typical size.
    """
    incoming_ids = feed.groupBy("id").agg(
        F.count("*").alias("feed_rows"),
        F.count_distinct("message_id").alias("messages"),
    )
    incoming_ids = materialize(incoming_ids, "incoming-ids")
    existing_by_id = fact.join(incoming_ids, "id", "left_semi").groupBy("id")
    conflict_type = (
        F.when(F.isnull("id"), "null")
        .when(F.col("stored_rows") > 0, "already_stored")
        .when(F.col("feed_rows") > 1, "repeated")
    )
    return (
        incoming_ids.join(
            existing_by_id.agg(F.count("*").alias("stored_rows")), "id", "left"
        )
        .fillna({"stored_rows": 0})
        .select(
            "id", conflict_type.alias("problem"), "feed_rows", "messages", "stored_rows"
        )
        .filter("problem IS NOT NULL")
    )


def dq_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the sale ids that would violate the fact table's primary key if the feed were appended.

    More `feed_rows` than `messages` means redelivery; several messages for an id are corrections.
    """
    lake = Lake(spark, data_dir)
    return find_key_conflicts(lake.read(FACT_FEED), lake.read(SALES_FACT))


def dq_foreign_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """List orphaned foreign keys in the feed and the two snowflaked dimensions."""
    lake = Lake(spark, data_dir)
    tables = [FACT_FEED, *(table for table in SNOWFLAKE if table is not SALES_FACT)]
    return find_orphan_keys({table: lake.read(table) for table in tables})


def dq_warehouse_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the warehouse's key and not-null constraints, which Parquet cannot enforce."""
    lake = Lake(spark, data_dir)
    return constraint_report({table: lake.read(table) for table in SNOWFLAKE})
