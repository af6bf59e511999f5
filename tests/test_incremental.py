"""Tests for incremental jobs: idempotency, split batches and failure recovery."""

from __future__ import annotations

from datetime import date, datetime
from pathlib import Path

import pytest

from tests.comparison import assert_matches_sql, collect_row_counts
from tests.failures import stopped_after
from tests.tables import (
    make_default_dimensions,
    make_staging_row,
    make_typed_row,
    write_tables,
)
from tillhouse.definitions import load_definition
from tillhouse.plans.mart_updates import (
    CATEGORY_HISTORY,
    CURRENT_MONTHLY_TREND,
    mart_monthly_incremental,
    mart_snapshot_history,
)
from tillhouse.plans.merge import dim_customer_merge, merge_dimension
from tillhouse.plans.upsert import (
    CURRENT_SALES,
    REJECTED_MESSAGES,
    apply_feed,
    fact_upsert,
)
from tillhouse.schema.members import STORES
from tillhouse.schema.staging import STAGING
from tillhouse.schema.warehouse import CUSTOMER_PET, FACT_FEED, SALES_FACT
from tillhouse.sources.lake import Lake

JANUARY, FEBRUARY, MARCH = (date(2023, month, 15) for month in (1, 2, 3))


@pytest.fixture
def moved_sale_dir(tmp_path) -> str:
    """Write tables whose feed moves January's only sale to March and has no valid update for February's."""
    sales = [
        make_typed_row(SALES_FACT, id=day.month, sale_date=day)
        for day in (JANUARY, FEBRUARY)
    ]
    feed = [
        make_typed_row(FACT_FEED, message_id=7, sale_date=MARCH),
        make_typed_row(FACT_FEED, message_id=8, id=2, store_id=0),
    ]
    tables = make_default_dimensions() | {SALES_FACT: sales, FACT_FEED: feed}
    return write_tables(tmp_path / "source", tables)


def list_table_files(lake: Lake, table, partition: str) -> list[Path]:
    files = sorted(Path(lake.path(table), partition).glob("*.parquet"))
    assert files
    return files


def test_merge_recovers_from_interruption_and_is_idempotent(spark, odd_dir, target):
    with stopped_after("append", CUSTOMER_PET):
        dim_customer_merge(spark, odd_dir, target.root)

    merged_df = dim_customer_merge(spark, odd_dir, target.root)
    assert_matches_sql(merged_df, load_definition("plans/merged_customers"), odd_dir)

    rerun_df = dim_customer_merge(spark, odd_dir, target.root)
    assert collect_row_counts(rerun_df) == collect_row_counts(
        merged_df.selectExpr("* EXCEPT (is_new)", "false")
    )


def test_in_place_merge_preserves_existing_surrogate_keys(target):
    staging_rows = [make_staging_row(store_name=name) for name in ("b", "a", "A")]
    write_tables(target.root, make_default_dimensions() | {STAGING: staging_rows})
    stores_df = merge_dimension(target, target, STORES).select("id", "name", "is_new")
    assert sorted(stores_df.collect()) == [
        (1, "a", False),
        (2, "A", True),
        (3, "b", True),
    ]


def test_late_arriving_messages_do_not_overwrite_newer_updates(spark, odd_dir, target):
    source = Lake(spark, odd_dir)
    for batch_filter in ("day(sent_at) >= 2", "day(sent_at) <= 2"):
        apply_feed(source.read(FACT_FEED).filter(batch_filter), source, target)

    sales_df = target.read(CURRENT_SALES).select(*SALES_FACT.columns, "message_id")
    assert_matches_sql(sales_df, load_definition("plans/upserted_fact"), odd_dir)
    assert set(collect_row_counts(target.read(REJECTED_MESSAGES)).values()) == {1}


def test_upsert_recovers_partition_lost_during_overwrite(spark, moved_sale_dir, target):
    with stopped_after("replace_partitions", CURRENT_SALES):
        fact_upsert(spark, moved_sale_dir, target.root)
    target.replace_partitions(
        CURRENT_SALES, target.read(CURRENT_SALES).limit(0), [202303]
    )
    february_files = list_table_files(target, CURRENT_SALES, "sale_month=202302")

    sales_df = fact_upsert(spark, moved_sale_dir, target.root).select(
        "id", "sale_date", "message_id"
    )

    assert sorted(sales_df.collect()) == [(1, MARCH, 7), (2, FEBRUARY, None)]
    assert (
        list_table_files(target, CURRENT_SALES, "sale_month=202302") == february_files
    )
    assert collect_row_counts(
        target.read(REJECTED_MESSAGES).select("message_id", "status")
    ) == {(8, "unknown_store"): 1}


def test_monthly_trend_applies_successive_feeds_to_affected_partitions_only(
    spark, moved_sale_dir, target
):
    def refresh_trend() -> list[tuple]:
        trend_df = mart_monthly_incremental(spark, moved_sale_dir, target.root)
        return sorted(trend_df.select("month", "orders_count", "touched").collect())

    with stopped_after("replace_partitions", CURRENT_MONTHLY_TREND):
        refresh_trend()
    february_files = list_table_files(
        target, CURRENT_MONTHLY_TREND, "sale_month=202302"
    )
    assert refresh_trend() == refresh_trend() == [(2, 1, False), (3, 1, True)]

    revert_message = make_typed_row(
        FACT_FEED, message_id=9, sent_at=datetime(2023, 11, 1)
    )
    write_tables(moved_sale_dir, {FACT_FEED: [revert_message]})
    assert refresh_trend() == [(1, 1, True), (2, 1, False)]
    assert (
        list_table_files(target, CURRENT_MONTHLY_TREND, "sale_month=202302")
        == february_files
    )


def test_snapshot_rerun_overwrites_only_its_date_partition(
    spark, moved_sale_dir, target
):
    mart_snapshot_history(
        spark, moved_sale_dir, target.root, [JANUARY, FEBRUARY, MARCH]
    )
    march_files = list_table_files(target, CATEGORY_HISTORY, f"as_of_date={MARCH}")
    write_tables(
        moved_sale_dir, {SALES_FACT: [make_typed_row(SALES_FACT, id=n) for n in (8, 9)]}
    )

    history_df = mart_snapshot_history(spark, moved_sale_dir, target.root, [FEBRUARY])

    assert dict(history_df.select("as_of_date", "sales_count").collect()) == {
        FEBRUARY: 3,
        MARCH: 2,
    }
    assert (
        list_table_files(target, CATEGORY_HISTORY, f"as_of_date={MARCH}") == march_files
    )
