"""Tests that check query plans for performance problems too subtle to notice on small tables."""

from __future__ import annotations

import re

import pytest

from tests.sessions import with_settings
from tillhouse.marts import ALL_MARTS
from tillhouse.marts.mart import DEFAULT_AS_OF
from tillhouse.plans import fact
from tillhouse.plans.staging import read_staging, typed_rows
from tillhouse.quality import cells, estimates, rows
from tillhouse.reports.products import (
    stock_expiry_risk,
    top_products_per_category_quarter,
)
from tillhouse.reports.stores import store_sales_rollup

# The JVM interprets methods above this bytecode size instead of JIT-compiling them.
MAX_JIT_METHOD_BYTES = 8000

WIDE_SCANS = (
    typed_rows,
    fact.fingerprinted_sales,
    fact.sales_and_rejected,
    cells.not_null_violations,
    cells.profile_columns,
    cells.rejection_reasons,
    rows.load_outcomes,
    rows.pet_fanout,
    rows.repeated_sales,
    estimates.estimate_dimension_sizes,
)


@pytest.fixture
def explain(spark, capsys):
    def get_plan(df, mode: str = "simple") -> str:
        df.explain(mode)
        return capsys.readouterr().out

    static_plan_conf = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with with_settings(spark, static_plan_conf):
        yield get_plan


@pytest.mark.parametrize("mart", ALL_MARTS, ids=lambda mart: mart.name)
def test_marts_preaggregate_fact_before_shuffle_and_prune_columns(
    spark, sample_dir, explain, mart
):
    plan = explain(mart.report(spark, sample_dir, DEFAULT_AS_OF))

    assert not re.search("Broadcast|Cartesian|description|email|seller_id", plan)
    for stage in plan.split("Exchange"):
        assert "wh_sales_fact" not in stage or "partial_" in stage


@pytest.mark.parametrize("scan", WIDE_SCANS)
def test_wide_scan_codegen_stays_within_jit_limit(
    spark, sample_dir, explain, monkeypatch, scan
):
    materialized_dfs = []
    monkeypatch.setattr(
        fact, "materialize", lambda df, label: materialized_dfs.append(df) or df
    )
    result = scan(read_staging(spark, sample_dir))

    code = explain(materialized_dfs[0] if materialized_dfs else result, "codegen")

    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", code)))
        <= MAX_JIT_METHOD_BYTES
    )


def test_date_filter_is_pushed_down_to_scan(spark, sample_dir, explain):
    plan = explain(stock_expiry_risk(spark, sample_dir), "formatted")
    assert (
        "GreaterThanOrEqual(sale_date,2023-07-03), LessThan(sale_date,2023-10-01)"
        in plan
    )


@pytest.mark.parametrize(
    ("broadcast_size", "names"),
    [("10m", set()), ("-1", {"store_country", "store_city"})],
)
def test_store_rollup_shuffles_customer_ids_with_grouping_keys_only(
    spark, sample_dir, explain, broadcast_size, names
):
    with with_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_size}):
        plan = explain(store_sales_rollup(spark, sample_dir), "formatted")

    shuffles = re.findall(r"\) Exchange\nInput .*customer_id#.*", plan)
    columns = set(re.findall(r"(\w+)#", " ".join(shuffles)))
    assert columns == {"customer_id", "store_id", "year", *names}
    assert ("Broadcast" in plan) == (broadcast_size != "-1")


def test_top_products_applies_window_group_limit_before_shuffle(
    spark, sample_dir, explain
):
    plan = explain(top_products_per_category_quarter(spark, sample_dir))
    assert re.search("WindowGroupLimit .* Partial", plan)
