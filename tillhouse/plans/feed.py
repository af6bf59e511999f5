"""Validate, deduplicate and apply the change feed of new and corrected sales.

Each message holds a full sale row. The latest valid message per sale is applied, with ties broken
by the larger message id, so the result is independent of redelivery and arrival order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.cleaning import all_not_null
from tillhouse.functions.months import sale_month
from tillhouse.operators.lookup import lookup_join, prune_dimension
from tillhouse.runtime.scratch import materialize
from tillhouse.schema.warehouse import FACT_FEED, SALES_FACT
from tillhouse.sources.storage import Storage

IS_ACCEPTED = "status = 'accepted'"


def validate_messages(feed: DataFrame, warehouse: Storage) -> DataFrame:
    """Deduplicate messages and set `status` to the first violated constraint, or `accepted`."""
    foreign_keys = FACT_FEED.foreign_keys
    id_lookups = (
        warehouse.read(dimension).selectExpr(
            f"id AS {column}", f"true AS known_{dimension.name}"
        )
        for column, dimension in foreign_keys.items()
    )
    status = F.when(~F.expr(all_not_null(SALES_FACT.columns)), "missing_value")
    for dimension in foreign_keys.values():
        status = status.when(
            F.isnull(f"known_{dimension.name}"), f"unknown_{dimension.name}"
        )
    pruned_lookups = (prune_dimension(lookup, feed) for lookup in id_lookups)
    joined = lookup_join(feed.distinct(), *pruned_lookups, how="left", like=feed)
    return joined.select(
        *FACT_FEED.columns, status.otherwise("accepted").alias("status")
    )


def get_latest_messages(messages: DataFrame) -> DataFrame:
    """Return the latest message per sale id, using partial aggregation before the shuffle."""
    value_cols = (column for column in SALES_FACT.columns if column != "id")
    latest = F.max(F.struct("sent_at", "message_id", *value_cols)).alias("latest")
    return FACT_FEED.conform(
        messages.groupBy("id").agg(latest).select("id", "latest.*")
    )


def with_null_version(fact: DataFrame) -> DataFrame:
    """Conform fact rows to the feed schema, with a null version that any message supersedes."""
    return FACT_FEED.conform(
        fact.selectExpr("NULL AS message_id", "NULL AS sent_at", "*")
    )


def compute_fact_checksum(fact: DataFrame) -> str:
    """Return a checksum that changes if any sale is inserted, deleted, updated or renumbered."""
    return "{}-{}".format(*fact.agg(F.count("*"), F.bit_xor(F.xxhash64("*"))).first())


def detect_sale_changes(sales: DataFrame, accepted_messages: DataFrame) -> DataFrame:
    """Return the latest accepted message per sale, if it is newer than the version in `sales`.

    The struct `replaced` holds the previous row, and is null for a new sale.
    """
    latest_messages = materialize(get_latest_messages(accepted_messages), "winners")
    row_struct = F.struct(*sales.columns).alias("replaced")
    previous_rows = sales.join(latest_messages, "id", "left_semi").select(
        "id", row_struct
    )
    changes = latest_messages.join(previous_rows, "id", "left").filter(
        "struct(sent_at, message_id) > struct(replaced.sent_at, replaced.message_id)"
    )
    return materialize(changes, "changes")


def upsert_sales(sales: DataFrame, changes: DataFrame) -> DataFrame:
    """Upsert `changes` into `sales` by sale id."""
    unchanged = sales.join(changes, "id", "left_anti")
    return FACT_FEED.conform(unchanged).unionByName(FACT_FEED.conform(changes))


def get_affected_months(changes: DataFrame) -> list[int]:
    """Return the months, such as 202307, of both the old and new dates of the changed sales."""
    dates = changes.selectExpr(
        "explode(array(sale_date, replaced.sale_date)) AS sale_date"
    )
    months = dates.dropna().select(sale_month()).distinct()
    return sorted(month for (month,) in months.collect())
