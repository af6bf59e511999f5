"""Tests that streams match the batch result for any input split, even after a mid-batch failure."""

from __future__ import annotations

from pathlib import Path

import pytest

from tests.comparison import assert_matches_sql, collect_row_counts
from tests.failures import stopped_after
from tests.sessions import with_settings
from tests.tables import (
    to_csv_text,
    make_edge_case_tables,
    make_staging_row,
    make_typed_row,
    write_files,
    write_tables,
)
from tillhouse.definitions import load_definition, expand_includes
from tillhouse.operators.constraints import enforce_constraints
from tillhouse.schema.staging import MALFORMED_LINES, REJECTED, STAGING
from tillhouse.schema.warehouse import (
    CUSTOMER,
    FACT_FEED,
    PRODUCT,
    SALES_FACT,
    SNOWFLAKE,
)
from tillhouse.sources.csv_extracts import ExtractFolder
from tillhouse.sources.lake import BATCH_BYTES_SETTING
from tillhouse.streaming import feed, marts
from tillhouse.streaming.extracts import LANDED_STAGING, start_extract_load
from tillhouse.streaming.snowflake import stream_snowflake_load

# Maps each stream to (source table, write to inject a failure after, expected SQL definition).
STREAMS = {
    marts.stream_monthly_trend: (
        STAGING,
        ("replace", marts.LIVE_MONTHLY_TREND),
        "streaming/staged_monthly_trend",
    ),
    marts.stream_top_products: (
        SALES_FACT,
        ("replace", marts.LIVE_TOP_PRODUCTS),
        "streaming/placed_top_products",
    ),
    feed.stream_constraint_gate: (
        FACT_FEED,
        ("write_batch", feed.ACCEPTED_MESSAGES),
        "streaming/routed_messages",
    ),
    feed.stream_store_daily_sales: (
        FACT_FEED,
        ("replace_partitions", feed.STORE_DAILY_SALES),
        "streaming/store_daily_sales",
    ),
}

LABELLED_SALES_SQL = """
SELECT sale_date, sale_quantity, sale_total_price AS total_price, customer_email,
    customer_pet_name, seller_email, store_email, product_name, supplier_name
FROM ${plans/typed_cells} WHERE is_complete
"""


@pytest.mark.parametrize("stream", STREAMS)
def test_stream_resumes_without_data_loss_or_duplicates(
    spark, tmp_path, target, stream
):
    source_table, failure_point, definition_name = STREAMS[stream]
    tables = make_edge_case_tables()
    source = write_tables(
        tmp_path / "source", tables | {source_table: tables[source_table][::2]}
    )
    with stopped_after(*failure_point):
        stream(spark, source, target.root)

    write_tables(source, {source_table: tables[source_table][1::2]}, files=2)
    with with_settings(spark, {BATCH_BYTES_SETTING: "1"}):
        result_df = stream(spark, source, target.root)

    assert_matches_sql(result_df, load_definition(definition_name), source)


@pytest.mark.parametrize("step", ["replace", "note_origin"])
def test_daily_updates_are_retained_for_latest_batch_only(
    spark, tmp_path, target, step
):
    tables = make_edge_case_tables()
    source = write_tables(
        tmp_path / "source", tables | {FACT_FEED: tables[FACT_FEED][::2]}
    )
    feed.stream_store_daily_sales(spark, source, target.root)
    write_tables(source, {FACT_FEED: tables[FACT_FEED][1::2]})
    with stopped_after(step, feed.STORE_DAILY_UPDATES):
        feed.stream_store_daily_sales(spark, source, target.root)

    totals_df = feed.stream_store_daily_sales(spark, source, target.root)

    assert_matches_sql(
        totals_df, load_definition("streaming/store_daily_sales"), source
    )
    assert (
        len(
            list(
                Path(target.root).rglob(f"{feed.STORE_DAILY_UPDATES.name}*/**/_SUCCESS")
            )
        )
        == 1
    )


def test_incremental_snowflake_load_preserves_surrogate_keys(spark, tmp_path, target):
    staging_rows = make_edge_case_tables()[STAGING]
    source = write_tables(tmp_path / "source", {STAGING: staging_rows[::2]})
    stream_snowflake_load(spark, source, target.root)
    initial_products = collect_row_counts(target.read(PRODUCT))

    write_tables(source, {STAGING: staging_rows[1::2]})
    with stopped_after("write_batch", CUSTOMER):
        stream_snowflake_load(spark, source, target.root)
    sales_df = stream_snowflake_load(spark, source, target.root)

    assert initial_products < collect_row_counts(target.read(PRODUCT))
    assert_matches_sql(
        sales_df.drop(*SALES_FACT.foreign_keys),
        expand_includes(LABELLED_SALES_SQL),
        source,
    )
    counts_df = target.row_counts([*SNOWFLAKE, REJECTED])
    assert_matches_sql(counts_df, load_definition("plans/snowflake_row_counts"), source)
    enforce_constraints({table: target.read(table) for table in SNOWFLAKE})


def test_landed_files_load_into_staging_and_trend_exactly_once(spark, tmp_path, target):
    def ingest_files(files: dict[str, str]) -> None:
        landing_folder = ExtractFolder(write_files(tmp_path / "inbox", files))
        start_extract_load(landing_folder, target).awaitTermination()

    def get_trend_order_count() -> int:
        return (
            marts.stream_monthly_trend(spark, target.root, target.root)
            .first()
            .orders_count
        )

    header, record = to_csv_text([make_staging_row()]).splitlines(keepends=True)
    with stopped_after("write_batch", LANDED_STAGING):
        ingest_files({"b.csv": header + record * 2})
    assert get_trend_order_count() == 2

    # The record with too few fields is synthetic.
    ingest_files({"a.csv": header + record + "too,short\n" + record * 2})

    assert get_trend_order_count() == 5
    assert collect_row_counts(target.read(LANDED_STAGING).select("file_name")) == {
        ("a.csv",): 3,
        ("b.csv",): 2,
    }
    assert collect_row_counts(target.read(MALFORMED_LINES)) == {
        ("a.csv", 3, "too,short", 3, "field_count", 2): 1
    }


def test_stream_cannot_append_to_full_refresh_table(target):
    target.clear(PRODUCT)
    with pytest.raises(ValueError, match="belongs to a batch job"):
        target.write_batch(PRODUCT, target.read(PRODUCT), batch_id=0)


def test_top_products_skips_many_higher_ranked_unknown_products(spark, target):
    sales = [
        make_typed_row(SALES_FACT, id=n, product_id=n, sale_quantity=n)
        for n in range(1, 150)
    ]
    write_tables(target.root, {SALES_FACT: sales, PRODUCT: [make_typed_row(PRODUCT)]})
    top_products_df = marts.stream_top_products(spark, target.root, target.root)
    assert collect_row_counts(top_products_df.select("place", "product_id")) == {
        (1, 1): 1
    }
