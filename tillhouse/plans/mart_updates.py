"""Incrementally updated marts: a monthly trend driven by the change feed, and dated snapshots."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.measures import aggregate_sales
from tillhouse.functions.months import month_start, sale_month
from tillhouse.marts.inputs import MartInputs
from tillhouse.marts.periods import SALES_MONTHLY_TREND
from tillhouse.marts.products import REVENUE_BY_CATEGORY, category_totals
from tillhouse.plans.feed import (
    IS_ACCEPTED,
    with_null_version,
    compute_fact_checksum,
    validate_messages,
    detect_sale_changes,
    get_affected_months,
    get_latest_messages,
    upsert_sales,
)
from tillhouse.runtime.scratch import scratch_scope
from tillhouse.schema.table import Table
from tillhouse.schema.warehouse import FACT_FEED, SALES_FACT
from tillhouse.sources.lake import Lake
from tillhouse.sources.storage import Storage

CURRENT_MONTHLY_TREND = Table(
    "current_monthly_trend",
    {**SALES_MONTHLY_TREND.columns, "touched": "boolean", "sale_month": "int"},
    partition_column="sale_month",
)

# Log of the messages applied to the trend; each was the latest for its sale at the time.
APPLIED_MESSAGES = Table("trend_applied_messages", FACT_FEED.columns, order_key=("id",))

CATEGORY_HISTORY = Table(
    "category_history",
    REVENUE_BY_CATEGORY.table.columns,
    order_key=REVENUE_BY_CATEGORY.order_key,
    partition_column="as_of_date",
)

# Three monthly runs, and a rerun of the second.
DEFAULT_RUN_DATES = (
    date(2023, 7, 1),
    date(2023, 8, 1),
    date(2023, 9, 1),
    date(2023, 8, 1),
)


@scratch_scope()
def update_monthly_trend(feed: DataFrame, warehouse: Storage, target: Lake) -> None:
    """Apply `feed` to the stored trend, overwriting only the affected month partitions.

    The fact table is not rewritten; applied messages are stored alongside the trend and merged
    with the fact on read. Affected months are recomputed rather than adjusted by deltas, so an
    interrupted run is safe to retry. If the fact table has changed since the trend was built, all
    months are recomputed.
    """
    fact = warehouse.read(SALES_FACT)
    base_df = with_null_version(fact)
    applied_df = target.read_or_empty(APPLIED_MESSAGES)
    sales = upsert_sales(base_df, get_latest_messages(applied_df))
    if (checksum := compute_fact_checksum(fact)) != target.origin(
        CURRENT_MONTHLY_TREND
    ):
        corrected_months = (
            []
            if applied_df.isEmpty()
            else get_affected_months(detect_sale_changes(base_df, applied_df))
        )
        target.replace(CURRENT_MONTHLY_TREND, _monthly_totals(sales, corrected_months))
        target.note_origin(CURRENT_MONTHLY_TREND, checksum)

    versions = sales.select("id", "sent_at", "message_id", "sale_date")
    changes = detect_sale_changes(
        versions, validate_messages(feed, warehouse).filter(IS_ACCEPTED)
    )
    months = get_affected_months(changes)
    if months:
        recent_sales = sales.filter(F.col("sale_date") >= month_start(months[0]))
        affected_sales = recent_sales.filter(sale_month().isin(months))
        totals = _monthly_totals(upsert_sales(affected_sales, changes), months)
        target.replace_partitions(CURRENT_MONTHLY_TREND, totals, months)
        target.append(APPLIED_MESSAGES, changes)


def write_category_snapshot(inputs: MartInputs, target: Lake, as_of: date) -> None:
    """Write category totals for sales before `as_of`, overwriting only that date's partition."""
    sales = inputs.sales.filter(F.col("sale_date") < as_of)
    totals = category_totals(aggregate_sales(sales, "product_id"), inputs.products)
    snapshot = totals.withColumn("as_of_date", F.lit(as_of))
    target.replace_partitions(CATEGORY_HISTORY, snapshot, [as_of])


def mart_monthly_incremental(
    spark: SparkSession, data_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Apply the feed to the trend in `target_dir`; `touched` flags the months a feed changed."""
    source = Lake(spark, data_dir)
    target = Lake.at(spark, target_dir)
    update_monthly_trend(source.read(FACT_FEED), source, target)
    return target.read(CURRENT_MONTHLY_TREND).drop("sale_month")


def mart_snapshot_history(
    spark: SparkSession,
    data_dir: str,
    target_dir: str | None = None,
    run_dates: Sequence[date] = DEFAULT_RUN_DATES,
) -> DataFrame:
    """Write a category snapshot for each of `run_dates` in order; return all stored snapshots."""
    inputs = MartInputs(Lake(spark, data_dir))
    target = Lake.at(spark, target_dir)
    for as_of in run_dates:
        write_category_snapshot(inputs, target, as_of)
    return target.read_or_empty(CATEGORY_HISTORY)


def _monthly_totals(sales: DataFrame, affected_months: list[int]) -> DataFrame:
    totals = aggregate_sales(sales, sale_month())
    totals = totals.withColumn("touched", F.col("sale_month").isin(affected_months))
    return totals.selectExpr(
        "sale_month DIV 100 AS year", "sale_month % 100 AS month", "*"
    )
