"""End-to-end pipeline from CSV files through staging and the snowflake schema to the marts."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from tillhouse.operators.frames import union_all
from tillhouse.plans.ingest import OnDamage, load_staging
from tillhouse.plans.mart_refresh import refresh_marts
from tillhouse.plans.snowflake import refresh_snowflake
from tillhouse.sources.csv_extracts import ExtractFolder
from tillhouse.sources.lake import Lake
from tillhouse.sources.storage import LOAD_AUDIT, build_row_count_report


def run_pipeline(
    folder: ExtractFolder, lake: Lake, as_of: date, at_row_grain: bool = False
) -> DataFrame:
    """Load the extracts in `folder` into `lake`, then write and return each table's row count.

    Corrupt files are skipped. Each stage reads the previous stage's output and overwrites its own
    tables, so the pipeline is safe to rerun after a failure at any point.
    """
    stage_reports = [
        build_row_count_report(
            lake.spark, load_staging(folder, lake, OnDamage.SET_ASIDE).row_counts
        ),
        refresh_snowflake(lake, lake, at_row_grain),
        refresh_marts(lake, lake, as_of).drop("as_of_date"),
    ]
    lake.replace(LOAD_AUDIT, union_all(stage_reports))
    return lake.read(LOAD_AUDIT)
