"""Column-level data-quality checks on staging values. Each check scans the table once."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.cleaning import with_pushdown_barrier, trim_to_null
from tillhouse.operators.frames import fill_missing_labels
from tillhouse.plans.staging import read_staging, typed_column_sql, typed_rows
from tillhouse.schema.staging import PARSED_COLUMNS, STAGING_COLUMNS, TYPED_STAGING


def profile_columns(staging: DataFrame) -> DataFrame:
    """Return each column's null, blank, padded and distinct value counts, and maximum length."""
    value_counts = _value_counts(staging, STAGING_COLUMNS)
    value, trimmed = F.col("value"), F.trim("value")

    def count_rows_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("count")))

    profile = value_counts.groupBy("position").agg(
        F.sum("count").alias("total_rows"),
        count_rows_where(value.isNull()).alias("null_rows"),
        count_rows_where(trimmed == "").alias("blank_rows"),
        count_rows_where((trimmed != "") & (trimmed != value)).alias("padded_rows"),
        F.count(value).alias("distinct_values"),
        F.max(F.length(value)).alias("max_length"),
    )
    profile = _with_column_names(profile, STAGING_COLUMNS)
    return fill_missing_labels(
        profile, "column_name", STAGING_COLUMNS, nullable=["max_length"]
    )


def not_null_violations(staging: DataFrame) -> DataFrame:
    """Count missing values, blank values and NOT NULL violations for each required column."""
    text_columns = [
        column for column in TYPED_STAGING.required if column not in PARSED_COLUMNS
    ]
    columns = [*PARSED_COLUMNS, *text_columns]
    unparseable_sql = ", ".join(
        f"{typed_column_sql(column)} IS NULL" for column in PARSED_COLUMNS
    )
    report = (
        staging.selectExpr("*", f"array({unparseable_sql}) AS unreadable")
        .selectExpr("unreadable", _unpivot_sql(columns))
        .groupBy("position")
        .agg(
            F.count("*").alias("total_rows"),
            F.count_if(F.isnull("value")).alias("missing_rows"),
            F.count_if(F.trim("value") == "").alias("blank_rows"),
            F.count_if(F.isnull("value") | F.get("unreadable", "position")).alias(
                "violations"
            ),
        )
    )
    return fill_missing_labels(
        _with_column_names(report, columns), "column_name", columns
    )


def count_unparseable_values(staging: DataFrame) -> DataFrame:
    """Count occurrences of each non-blank value that fails to parse in a numeric or date column."""
    bad_value_exprs = {
        column: f"if({typed_column_sql(column)} IS NULL, {trim_to_null(column)}, NULL)"
        for column in PARSED_COLUMNS
    }
    counts = _value_counts(staging, bad_value_exprs.values()).filter(
        "value IS NOT NULL"
    )
    return _with_column_names(counts, bad_value_exprs).toDF(
        "column_name", "bad_value", "row_count"
    )


def rejection_reasons(staging: DataFrame) -> DataFrame:
    """Count the rows that a load would reject, grouped by their set of invalid columns."""
    invalid_columns_sql = ", ".join(
        f"if({column} IS NULL, '{column}', NULL)"
        for column in sorted(TYPED_STAGING.required)
    )
    return (
        typed_rows(staging)
        .selectExpr(
            with_pushdown_barrier(
                f"concat_ws(',', {invalid_columns_sql}) AS faulty_columns"
            )
        )
        .filter("faulty_columns <> ''")
        .groupBy("faulty_columns")
        .agg(F.count("*").alias("row_count"))
    )


def dq_staging_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile all raw staging columns before a load."""
    return profile_columns(read_staging(spark, data_dir))


def dq_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the staging rows that the warehouse would reject, per required column.

    Empty strings pass in text columns. Blank, unparseable or out-of-range numbers and dates fail.
    """
    return not_null_violations(read_staging(spark, data_dir))


def dq_cast_reject(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the staged numbers and dates that cannot be parsed, with their row counts."""
    return count_unparseable_values(read_staging(spark, data_dir))


def dq_rejection_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which columns fail together, showing how many rows each fix would recover."""
    return rejection_reasons(read_staging(spark, data_dir))


def _unpivot_sql(exprs: Iterable[str]) -> str:
    """Return SQL that unpivots `exprs` into `value`, using `position` to avoid shuffling names."""
    return f"posexplode(array({', '.join(exprs)})) AS (position, value)"


def _value_counts(staging: DataFrame, exprs: Iterable[str]) -> DataFrame:
    return staging.selectExpr(_unpivot_sql(exprs)).groupBy("position", "value").count()


def _with_column_names(report: DataFrame, columns: Iterable[str]) -> DataFrame:
    names = ", ".join(f"'{column}'" for column in columns)
    return report.selectExpr(
        f"array({names})[position] AS column_name", "* EXCEPT (position)"
    )
