"""End-to-end tests that run jobs through the CLI."""

from __future__ import annotations

import pytest

from tests.comparison import assert_matches_sql, collect_row_counts
from tests.tables import to_csv_text, make_staging_row, write_files
from tillhouse.cli import main
from tillhouse.definitions import load_definition
from tillhouse.plans.denormalize import WIDE_SALES
from tillhouse.plans.mart_updates import CATEGORY_HISTORY, CURRENT_MONTHLY_TREND
from tillhouse.plans.upsert import CURRENT_SALES
from tillhouse.schema.staging import STAGING
from tillhouse.schema.warehouse import PRODUCT, SALES_FACT
from tillhouse.streaming.marts import LIVE_TOP_PRODUCTS


def run(command: str, source: str, target: str) -> int:
    return main([*command.split(), "--source", source, "--target", target])


@pytest.fixture
def extracts(tmp_path) -> str:
    sales = [
        make_staging_row(sale_total_price=price) for price in ("1.00", "1.01", "free")
    ]
    # The second file is deliberately malformed (unterminated quote).
    return write_files(
        tmp_path / "in", {"a.csv": to_csv_text(sales), "b.csv": 'header\n"open\n'}
    )


def test_failed_ingest_exits_nonzero_but_keeps_earlier_files(extracts, target, caplog):
    assert run("ingest", extracts, target.root) == 1
    assert "b.csv, line 2" in caplog.text
    assert target.read(STAGING).count() == 3


@pytest.mark.parametrize(
    ("command", "table"),
    [
        ("snowflake", SALES_FACT),
        ("publish", SALES_FACT),
        ("widen", WIDE_SALES),
        ("merge", PRODUCT),
        ("upsert", CURRENT_SALES),
        ("trend", CURRENT_MONTHLY_TREND),
        ("snapshot", CATEGORY_HISTORY),
        ("stream top-products", LIVE_TOP_PRODUCTS),
    ],
)
def test_command_populates_target_table(odd_dir, target, command, table):
    assert run(command, odd_dir, target.root) == 0
    assert collect_row_counts(target.read(table))


def test_report_writes_output_but_never_overwrites_existing_directory(
    spark, odd_dir, target
):
    args = ["report", "stock_expiry_risk", "--as-of", "2023-10-01"]
    args += ["--source", odd_dir, "--output", target.root]
    assert main(args) == 0
    with pytest.raises(Exception, match="already exists"):
        main(args)
    stored_df = spark.read.parquet(target.root)
    assert_matches_sql(stored_df, load_definition("reports/stock_at_risk"), odd_dir)


@pytest.mark.parametrize(
    ("command", "text"),
    [
        ([], "Rebuild the nineteen marts"),
        (["report"], "Score every buying customer"),
        (["stream"], "Keep the ten best sellers current"),
    ],
)
def test_help_includes_job_descriptions(capsys, command, text):
    with pytest.raises(SystemExit):
        main([*command, "--help"])
    assert text in capsys.readouterr().out
