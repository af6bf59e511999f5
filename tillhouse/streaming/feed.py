"""Streaming queries over the feed of new and corrected sales.

Redeliveries and corrections can arrive arbitrarily late, so deduplication state can never expire.
It is kept in the output tables, sorted by key, rather than in a state store. Each micro-batch scans
only the key ranges it covers and filters to its own keys before any shuffle.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillhouse.functions.measures import TOTALS_SCHEMA, roll_up
from tillhouse.functions.months import sale_month
from tillhouse.operators.frames import union_all
from tillhouse.plans.feed import (
    IS_ACCEPTED,
    validate_messages,
    detect_sale_changes,
    get_affected_months,
    get_latest_messages,
)
from tillhouse.runtime.scratch import materialize, materialize_with_metrics
from tillhouse.schema.table import Table
from tillhouse.schema.warehouse import FACT_FEED
from tillhouse.sources.lake import Lake
from tillhouse.sources.storage import Storage
from tillhouse.streaming import runner
from tillhouse.streaming.history import BatchHistory

ACCEPTED_MESSAGES = Table(
    "accepted_messages", FACT_FEED.columns, order_key=("message_id",)
)

REJECTED_MESSAGES = Table(
    "rejected_messages",
    {**FACT_FEED.columns, "status": "string"},
    optional=FACT_FEED.optional,
    order_key=("message_id",),
)

# Every message applied to the totals as the latest version of its sale, with the one it replaced.
APPLIED_MESSAGES = Table(
    "daily_applied_messages",
    {**FACT_FEED.columns, "replaced": f"struct<{FACT_FEED.schema}>"},
    optional=("replaced",),
    order_key=("id",),
)

STORE_DAILY_SALES = Table(
    "store_daily_sales",
    {"store_id": "bigint", "sale_date": "date", **TOTALS_SCHEMA, "sale_month": "int"},
    order_key=("store_id", "sale_date"),
    partition_column="sale_month",
)

# Updated totals for the month partitions affected by the latest batch, staged before publishing.
STORE_DAILY_UPDATES = Table("store_daily_updates", STORE_DAILY_SALES.columns)

# Maximum number of key ranges per batch in the predicate used for file and page skipping.
_KEY_RANGES = 32

_GATE, _DAILY_SALES = "gate", "daily-sales"


def start_constraint_gate(
    source: Lake, target: Lake, every: str | None = None
) -> StreamingQuery:
    """Validate and deduplicate messages, routing each to the accepted or rejected table.

    Rejected messages include the rejection reason.
    """
    feed_df = source.read_stream(FACT_FEED)
    return runner.start(
        feed_df, partial(_route_messages, source, target), target, _GATE, every
    )


def start_store_daily_sales(
    source: Lake, target: Lake, every: str | None = None
) -> StreamingQuery:
    """Maintain daily totals per store. A correction retracts its sale's previous contribution."""
    feed_df = source.read_stream(FACT_FEED)
    return runner.start(
        feed_df,
        partial(_update_daily_totals, source, target),
        target,
        _DAILY_SALES,
        every,
    )


def read_routed_messages(target: Lake) -> DataFrame:
    """Return all accepted and rejected messages with their validation status."""
    accepted_df = target.read_or_empty(ACCEPTED_MESSAGES).selectExpr(
        "*", "'accepted' AS status"
    )
    routed_df = accepted_df.unionByName(target.read_or_empty(REJECTED_MESSAGES))
    return routed_df.select("message_id", "id", "sale_date", "total_price", "status")


def stream_constraint_gate(
    spark: SparkSession, data_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Validate available feed messages, write them to `target_dir`, and return their statuses."""
    source = Lake(spark, data_dir)
    target = Lake.at(spark, target_dir)
    start_constraint_gate(source, target).awaitTermination()
    return read_routed_messages(target)


def stream_store_daily_sales(
    spark: SparkSession, data_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Update and return the daily store totals in `target_dir` using available feed messages."""
    source = Lake(spark, data_dir)
    target = Lake.at(spark, target_dir)
    start_store_daily_sales(source, target).awaitTermination()
    return target.read_or_empty(STORE_DAILY_SALES).drop("sale_month")


def _route_messages(
    warehouse: Storage, target: Lake, messages: DataFrame, batch_id: int
) -> None:
    history = BatchHistory(target, runner.get_state_lake(target, _GATE))
    seen_ids_df = union_all(
        history.before(table, batch_id).select("message_id")
        for table in (ACCEPTED_MESSAGES, REJECTED_MESSAGES)
    )
    seen_ids_df = _filter_by_batch_keys(seen_ids_df, messages, "message_id")
    validated_df = validate_messages(messages, warehouse).join(
        seen_ids_df, "message_id", "left_anti"
    )
    validated_df = materialize(validated_df, "judged")
    target.write_batches(
        {
            ACCEPTED_MESSAGES: validated_df.filter(IS_ACCEPTED),
            REJECTED_MESSAGES: validated_df.filter(f"NOT {IS_ACCEPTED}"),
        },
        batch_id,
    )


def _update_daily_totals(
    warehouse: Storage, target: Lake, messages: DataFrame, batch_id: int
) -> None:
    """Apply one micro-batch to the daily totals.

    Each step reads the previous step's persisted output, so retries are idempotent.
    """
    state = runner.get_state_lake(target, _DAILY_SALES)
    applied_df = BatchHistory(target, state).before(APPLIED_MESSAGES, batch_id)
    applied_df = _filter_by_batch_keys(applied_df, messages, "id")
    accepted_df = validate_messages(messages, warehouse).filter(IS_ACCEPTED)
    changes_df = detect_sale_changes(get_latest_messages(applied_df), accepted_df)
    target.complete_batches({APPLIED_MESSAGES: changes_df}, batch_id)

    changes_df = target.read_batch(APPLIED_MESSAGES, batch_id)
    months = get_affected_months(changes_df)
    if state.origin(STORE_DAILY_UPDATES) != str(batch_id):
        existing_df = target.read_or_empty(STORE_DAILY_SALES).filter(
            F.col("sale_month").isin(months)
        )
        combined_df = existing_df.unionByName(_compute_daily_deltas(changes_df))
        totals_df = roll_up(combined_df, "store_id", "sale_date", "sale_month").filter(
            "orders_count > 0"
        )
        state.replace(STORE_DAILY_UPDATES, totals_df)
        state.note_origin(STORE_DAILY_UPDATES, str(batch_id))

    target.replace_partitions(
        STORE_DAILY_SALES, state.read(STORE_DAILY_UPDATES), months
    )


def _compute_daily_deltas(changes_df: DataFrame) -> DataFrame:
    """Return positive deltas for changed sales and negative deltas for the rows they replace."""

    def to_signed_deltas(sales_df: DataFrame, sign: int) -> DataFrame:
        return sales_df.select(
            "store_id",
            "sale_date",
            (sign * F.col("total_price")).alias("total_revenue"),
            F.lit(sign).alias("orders_count"),
            (sign * F.col("sale_quantity").cast("bigint")).alias("total_items_sold"),
        )

    replaced_df = changes_df.filter("replaced IS NOT NULL").select("replaced.*")
    deltas_df = to_signed_deltas(changes_df, 1).unionByName(
        to_signed_deltas(replaced_df, -1)
    )
    return deltas_df.select("*", sale_month())


def _filter_by_batch_keys(
    stored_df: DataFrame, batch_df: DataFrame, key: str
) -> DataFrame:
    """Return the stored rows whose key appears in the batch.

    Range predicates are built by bucketing keys on the log of their distance from the maximum key,
    so an old outlier gets its own range instead of widening the range of recent keys.
    """
    keys_df, metrics = materialize_with_metrics(
        batch_df.select(key).dropna().distinct(),
        "batch-keys",
        F.max(key).alias("greatest"),
    )
    distance_from_max = F.lit(float(metrics["greatest"] or 0)) - F.col(key)
    bucket = F.floor(F.log2(1 + distance_from_max) * _KEY_RANGES / 65)
    ranges = keys_df.groupBy(bucket).agg(F.min(key), F.max(key)).collect()
    predicate = " OR ".join(
        f"{key} >= {low} AND {key} <= {high}" for _, low, high in ranges
    )
    return stored_df.filter(predicate or "false").join(keys_df, key, "left_semi")
