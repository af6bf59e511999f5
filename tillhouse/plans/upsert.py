"""Incremental upsert of the feed into a stored fact table.

The fact table is partitioned by month, and only affected partitions are rewritten. Their new
contents are written to a pending table and published from there. If a run is interrupted while
publishing, the next run completes it, so a sale that changes month is never lost or duplicated.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.months import sale_month
from tillhouse.operators.frames import create_literal_df
from tillhouse.plans.feed import (
    IS_ACCEPTED,
    with_null_version,
    compute_fact_checksum,
    validate_messages,
    detect_sale_changes,
    get_affected_months,
    upsert_sales,
)
from tillhouse.runtime.scratch import materialize, scratch_scope
from tillhouse.schema.table import Table
from tillhouse.schema.warehouse import FACT_FEED, SALES_FACT
from tillhouse.sources.lake import Lake
from tillhouse.sources.storage import Storage

CURRENT_SALES = Table(
    "current_sales",
    {**FACT_FEED.columns, "sale_month": "int"},
    optional=("message_id", "sent_at"),
    primary_key="id",
    partition_column="sale_month",
)

REJECTED_MESSAGES = Table(
    "upsert_rejected_messages",
    {**FACT_FEED.columns, "status": "string"},
    optional=FACT_FEED.optional,
    order_key=("message_id",),
)

PENDING_SALES = Table(
    "pending_sales", CURRENT_SALES.columns, optional=CURRENT_SALES.optional
)
PENDING_MONTHS = Table("pending_months", {"months": "array<int>"})


@scratch_scope()
def apply_feed(feed: DataFrame, warehouse: Storage, target: Lake) -> None:
    """Upsert valid messages into `CURRENT_SALES` and quarantine invalid ones.

    `CURRENT_SALES` is initialized from the warehouse fact table and resynced whenever that table
    changes. Each row tracks its source message, so neither a resync nor a later run with older
    messages reverts a correction.
    """
    _publish_pending(target)
    _sync_with_fact(warehouse.read(SALES_FACT), target)

    validated = materialize(validate_messages(feed, warehouse), "judged")
    _quarantine(validated.filter(f"NOT {IS_ACCEPTED}"), target)

    current_sales = target.read(CURRENT_SALES)
    versions = current_sales.select("id", "sent_at", "message_id", "sale_date")
    changes = detect_sale_changes(versions, validated.filter(IS_ACCEPTED))
    months = get_affected_months(changes)
    if months:
        merged = upsert_sales(
            current_sales.filter(F.col("sale_month").isin(months)), changes
        )
        _overwrite_months(target, merged.select("*", sale_month()), months)


@dataclass(frozen=True)
class CorrectedWarehouse:
    """A read-only warehouse view that replaces the fact table with a lake's `CURRENT_SALES`."""

    warehouse: Storage
    corrections: Lake

    def __post_init__(self) -> None:
        if self.corrections.origin(CURRENT_SALES) != compute_fact_checksum(
            self.warehouse.read(SALES_FACT)
        ):
            raise ValueError(
                f"{self.corrections.root} is behind the fact; apply the feed first"
            )

    @property
    def spark(self) -> SparkSession:
        """The Spark session used to read the tables."""
        return self.warehouse.spark

    def extract(self, table: Table, columns: Sequence[str] = ("*",)) -> DataFrame:
        """Select the given expressions from a table, like `Storage.extract`."""
        if table is not SALES_FACT:
            return self.warehouse.extract(table, columns)
        return table.conform(self.corrections.read(CURRENT_SALES)).selectExpr(*columns)


def fact_upsert(
    spark: SparkSession, data_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Upsert the feed into the fact table copy in `target_dir` and return it with message ids."""
    source = Lake(spark, data_dir)
    target = Lake.at(spark, target_dir)
    apply_feed(source.read(FACT_FEED), source, target)
    return target.read(CURRENT_SALES).selectExpr(*SALES_FACT.columns, "message_id")


def _sync_with_fact(fact: DataFrame, target: Lake) -> None:
    checksum = compute_fact_checksum(fact)
    synced_checksum = target.origin(CURRENT_SALES)
    if checksum == synced_checksum:
        return
    if target.has(PENDING_MONTHS):
        current_sales = target.read(CURRENT_SALES)
        sales = upsert_sales(
            with_null_version(fact), current_sales.filter("message_id IS NOT NULL")
        )
        months = (
            current_sales.select("sale_month")
            .union(fact.select(sale_month()))
            .distinct()
            .collect()
        )
        _overwrite_months(
            target, sales.select("*", sale_month()), [month for (month,) in months]
        )
    else:
        # No partition has been published yet, so there are no corrections to preserve.
        target.replace(CURRENT_SALES, with_null_version(fact).select("*", sale_month()))
    target.note_origin(CURRENT_SALES, checksum)


def _overwrite_months(target: Lake, sales: DataFrame, months: list[int]) -> None:
    target.replace(PENDING_SALES, sales)
    target.replace(
        PENDING_MONTHS, create_literal_df(target.spark, [[months]], months="array<int>")
    )
    _publish_pending(target)


def _quarantine(rejected: DataFrame, target: Lake) -> None:
    quarantined = target.read_or_empty(REJECTED_MESSAGES)
    target.append(
        REJECTED_MESSAGES, rejected.join(quarantined, "message_id", "left_anti")
    )


def _publish_pending(target: Lake) -> None:
    """Publish any pending monthly partitions.

    The single `PENDING_MONTHS` row is a commit marker, written only after all sales are saved.
    """
    pending = target.read_or_empty(PENDING_MONTHS).first()
    if pending:
        target.replace_partitions(
            CURRENT_SALES, target.read(PENDING_SALES), pending.months
        )
        target.clear(PENDING_MONTHS)
