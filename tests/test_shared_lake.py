"""Tests that sales are counted exactly once when jobs share a lake or their input is rebuilt."""

from __future__ import annotations

from datetime import date
from itertools import permutations

import pytest

from tests.comparison import assert_matches_sql, collect_row_counts
from tests.failures import stopped_after
from tests.sessions import with_settings
from tests.tables import (
    make_default_dimensions,
    make_staging_row,
    make_typed_row,
    write_tables,
)
from tillhouse.definitions import load_definition
from tillhouse.plans import upsert
from tillhouse.plans.mart_updates import mart_monthly_incremental
from tillhouse.plans.merge import merge_dimension, read_existing_members
from tillhouse.plans.staging import select_complete_rows
from tillhouse.schema.members import STORES
from tillhouse.schema.staging import STAGING
from tillhouse.schema.warehouse import FACT_FEED, SALES_FACT, STORE
from tillhouse.sources.lake import Lake
from tillhouse.streaming.feed import stream_constraint_gate, stream_store_daily_sales
from tillhouse.streaming.marts import stream_monthly_trend, stream_top_products
from tillhouse.streaming.snowflake import stream_snowflake_load

DEFINITIONS_BY_JOB = {
    stream_store_daily_sales: "streaming/store_daily_sales",
    mart_monthly_incremental: "plans/updated_monthly_trend",
    stream_constraint_gate: "streaming/routed_messages",
    upsert.fact_upsert: "plans/upserted_fact",
}
JOB_PAIRS = [list(DEFINITIONS_BY_JOB)[:2], list(DEFINITIONS_BY_JOB)[2:]]


def make_messages(sale_id: int) -> list[dict]:
    """Build two feed messages: one that moves the given sale to March, and one that is invalid."""
    return [
        make_typed_row(
            FACT_FEED, message_id=sale_id, id=sale_id, sale_date=date(2023, 3, 1)
        ),
        make_typed_row(FACT_FEED, message_id=-sale_id, store_id=0),
    ]


@pytest.fixture
def source(tmp_path) -> str:
    sales = [make_typed_row(SALES_FACT, id=sale_id) for sale_id in (1, 2, 3)]
    tables = {
        SALES_FACT: sales,
        FACT_FEED: make_messages(1),
        STAGING: [make_staging_row()] * 3,
    }
    return write_tables(tmp_path / "source", make_default_dimensions() | tables)


@pytest.mark.parametrize(
    ("first", "second"), [o for pair in JOB_PAIRS for o in permutations(pair)]
)
def test_jobs_sharing_a_feed_are_isolated(spark, source, target, first, second):
    first(spark, source, target.root)
    write_tables(source, {FACT_FEED: make_messages(2)})
    for job in (second, first):
        assert_matches_sql(
            job(spark, source, target.root),
            load_definition(DEFINITIONS_BY_JOB[job]),
            source,
        )
    if upsert.fact_upsert in (first, second):
        assert (
            collect_row_counts(
                target.read(upsert.REJECTED_MESSAGES).select("status")
            ).total()
            == 2
        )


@pytest.mark.parametrize(
    ("stream", "followed", "count"),
    [
        (stream_top_products, SALES_FACT, "sales_count"),
        (stream_monthly_trend, STAGING, "orders_count"),
    ],
)
def test_totals_reset_after_full_refresh(
    spark, source, target, stream, followed, count
):
    write_tables(target.root, make_default_dimensions())
    for _ in range(2):
        target.replace(followed, Lake(spark, source).read(followed))
        assert stream(spark, target.root, target.root).first()[count] == 3


def test_snowflake_stream_is_idempotent_and_rejects_batch_changes(
    spark, source, target
):
    with stopped_after("write_batch", SALES_FACT):
        stream_snowflake_load(spark, source, target.root)
    assert stream_top_products(spark, target.root, target.root).first().sales_count == 3
    stream_snowflake_load(spark, source, target.root)
    assert stream_top_products(spark, target.root, target.root).first().sales_count == 3

    source_lake = Lake(spark, source)
    write_tables(target.root, {STAGING: [make_staging_row(store_name="new")]})
    for merge_source in (source_lake, target):
        with pytest.raises(ValueError, match="belongs to a stream"):
            merge_dimension(merge_source, target, STORES)

    source_lake.replace(STAGING, target.read(STAGING))
    with pytest.raises(Exception, match="was replaced"):
        stream_snowflake_load(spark, source, target.root)
    assert (target.read(SALES_FACT).count(), target.read(STORE).count()) == (3, 1)


def test_stream_rejects_batch_merged_dimensions(spark, source, target):
    merge_dimension(Lake(spark, source), target, STORES)
    with pytest.raises(Exception, match="belongs to a batch job"):
        stream_snowflake_load(spark, source, target.root)


def test_large_dimension_is_prefiltered_by_staging_keys(spark, target):
    stores = [
        make_typed_row(STORE, id=n, name=f"store {n}", state=None) for n in range(5_000)
    ]
    staging_rows = [
        make_staging_row(store_name=name, store_state=None)
        for name in ("store 7", "new")
    ]
    write_tables(target.root, {STORE: stores, STAGING: staging_rows})
    keys_df = select_complete_rows(target.read(STAGING), STORES.natural_key)
    with with_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "4k"}):
        assert collect_row_counts(
            read_existing_members(target.read, STORES, keys_df).select("id")
        ) == {(7,): 1}
        inserted_df = merge_dimension(target, target, STORES).filter("is_new")
    assert collect_row_counts(inserted_df.select("id", "name")) == {(5_000, "new"): 1}
