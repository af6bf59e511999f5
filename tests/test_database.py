"""Tests for JDBC reads and writes against an embedded database."""

from __future__ import annotations

from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from tests.comparison import assert_matches_sql, collect_row_counts
from tests.sessions import with_settings
from tests.tables import make_typed_row, write_tables
from tillhouse.definitions import load_definition
from tillhouse.plans.snowflake import refresh_snowflake
from tillhouse.schema.staging import STAGING
from tillhouse.schema.table import Table
from tillhouse.schema.warehouse import (
    CUSTOMER,
    CUSTOMER_PET,
    PRODUCT,
    SALES_FACT,
    STORE,
)
from tillhouse.sources.database import CONNECTIONS_SETTING, Database, LoadError
from tillhouse.sources.lake import Lake


@pytest.fixture
def database(spark) -> Database:
    return replace(
        Database.embedded(spark), batch_size=7, rows_per_scan=10, connections=4
    )


def test_refreshes_snowflake_from_staging_in_same_database(spark, odd_dir, database):
    database.replace_all({STAGING: Lake(spark, odd_dir).read(STAGING)})
    assert (
        len(collect_row_counts(database.read(STAGING).select(F.spark_partition_id())))
        == 4
    )

    refresh_snowflake(database, database)

    assert_matches_sql(
        database.read(SALES_FACT), load_definition("plans/sales_fact"), odd_dir
    )


def test_existing_fact_table_supports_date_as_sale_date_alias(spark, odd_dir, database):
    sales_df = Lake(spark, odd_dir).read(SALES_FACT)
    empty_df = sales_df.withColumnRenamed("sale_date", "date").limit(0)
    database.replace_all({Table(SALES_FACT.name, dict(empty_df.dtypes)): empty_df})

    database.replace_all({SALES_FACT: sales_df})

    assert collect_row_counts(database.read(SALES_FACT)) == collect_row_counts(sales_df)


def test_schema_mismatch_raises_and_leaves_table_unchanged(spark, odd_dir, database):
    stores_df = Lake(spark, odd_dir).read(STORE)
    mismatched_table = Table(STORE.name, {"id": "bigint"})
    database.replace_all({mismatched_table: stores_df})

    with pytest.raises(LoadError, match="store lacks name"):
        database.replace_all({STORE: stores_df})

    assert collect_row_counts(database.read(mismatched_table)) == collect_row_counts(
        stores_df.select("id")
    )


def test_foreign_key_violation_fails_without_retry(target, database, caplog):
    write_tables(target.root, {CUSTOMER_PET: [], CUSTOMER: [make_typed_row(CUSTOMER)]})
    with pytest.raises(Exception, match="foreign key"):
        database.replace_all(
            {table: target.read(table) for table in (CUSTOMER, CUSTOMER_PET)}
        )
    assert "trying again" not in caplog.text


def test_rows_are_materialized_at_full_parallelism_before_overwrite(spark, database):
    table = Table("tasks", {"task": "int"})
    df = spark.range(20, numPartitions=20).select(F.spark_partition_id().alias("task"))
    database.replace_all({table: df})
    with pytest.raises(Exception, match="no rows today"):
        database.replace_all(
            {table: df.select(F.raise_error("no rows today").alias("task"))}
        )
    assert len(collect_row_counts(database.read(table))) == 20


@pytest.mark.parametrize("table", [STORE, STAGING], ids=["with a key", "without a key"])
def test_task_retry_does_not_duplicate_rows(
    spark, odd_dir, database, monkeypatch, table
):
    original_insert = Database._insert

    def insert_twice(*args) -> None:
        monkeypatch.undo()
        original_insert(*args)
        original_insert(*args)

    monkeypatch.setattr(Database, "_insert", insert_twice)
    df = Lake(spark, odd_dir).read(table)
    database.replace_all({table: df})
    assert collect_row_counts(database.read(table)) == collect_row_counts(df)


def test_postgresql_partitions_keyless_table_reads_by_ctid_range(spark, monkeypatch):
    def get_predicates(pages: int) -> list[str]:
        monkeypatch.setattr(
            Database, "_number", lambda _, sql: 900 if "count" in sql else pages
        )
        database = Database(
            spark, "jdbc:postgresql://host/sales", connections=3, rows_per_scan=10
        )
        return database._slices(STAGING)

    assert get_predicates(pages=10) == [
        "ctid <= '(3,0)'::tid",
        "ctid > '(3,0)'::tid AND ctid <= '(6,0)'::tid",
        "ctid > '(6,0)'::tid",
    ]
    assert [predicate[:4] for predicate in get_predicates(pages=0)] == ["mod("] * 3


def test_reads_limits_from_spark_conf_and_credentials_from_env(spark, monkeypatch):
    # These are dummy credentials for the test.
    monkeypatch.setenv("TILLHOUSE_JDBC_USER", "made-up-user")
    monkeypatch.setenv("TILLHOUSE_JDBC_PASSWORD", "made-up-common")
    monkeypatch.setenv("TILLHOUSE_TARGET_PASSWORD", "made-up-own")

    with with_settings(spark, {CONNECTIONS_SETTING: "64"}):
        database = Database.at(spark, "jdbc:postgresql://host/sales", "target")

    assert (database.connections, database.batch_size) == (64, 5000)
    assert database.properties == {"user": "made-up-user", "password": "made-up-own"}
    assert "made-up" not in repr(database)
