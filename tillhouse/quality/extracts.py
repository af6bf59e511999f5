"""Data quality checks on raw CSV extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.schema.staging import EXTRACT_LINES
from tillhouse.sources.csv_extracts import ValidatedExtracts
from tillhouse.sources.lake import Lake


def malformed_records(lines: DataFrame) -> DataFrame:
    """Return the badly quoted, short and long records in a table of numbered lines."""
    records = ValidatedExtracts.from_numbered_lines(lines).malformed_records()
    return records.withColumnRenamed("first_line", "line_no")


def dq_malformed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every record that would fail a load, with its location and raw text for repair."""
    return malformed_records(Lake(spark, data_dir).read(EXTRACT_LINES))
