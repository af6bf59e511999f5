"""Cleaning and type casting for the all-string staging table.

Strings are trimmed of spaces. Numbers and dates are parsed from mixed formats and become null if
parsing fails. A row or dimension member is complete if none of its required values is null.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions.cleaning import all_not_null, with_pushdown_barrier, parse_as
from tillhouse.schema.staging import PARSED_COLUMNS, STAGING, TYPED_STAGING
from tillhouse.sources.lake import Lake

TYPED_COLUMNS = tuple(TYPED_STAGING.columns)

# Whether a typed row can be loaded as a sale.
IS_COMPLETE = all_not_null(TYPED_STAGING.required)


def read_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw staging table from the lake at `data_dir`."""
    return Lake(spark, data_dir).read(STAGING)


def typed_column_sql(column: str) -> str:
    """Return the SQL expression that cleans a staging column and casts it to its target type."""
    return parse_as(
        column, TYPED_STAGING.columns[column], column in TYPED_STAGING.optional
    )


def typed_rows(
    staging: DataFrame, columns: Sequence[str] = TYPED_COLUMNS, keep: Sequence[str] = ()
) -> DataFrame:
    """Select the raw expressions in `keep`, followed by `columns` cast to their target types."""
    projection = [
        f"{typed_column_sql(name)} AS {name}"
        for name in columns
        if name not in PARSED_COLUMNS
    ]
    parse_exprs = [
        f"{typed_column_sql(name)} AS {name}"
        for name in columns
        if name in PARSED_COLUMNS
    ]
    if parse_exprs:
        projection.append(with_pushdown_barrier(*parse_exprs))
    typed_df = staging.selectExpr(*keep, *projection)
    return typed_df.selectExpr(*typed_df.columns[: len(keep)], *columns)


def select_complete_rows(
    staging: DataFrame, columns: Sequence[str] = TYPED_COLUMNS, keep: Sequence[str] = ()
) -> DataFrame:
    """Like `typed_rows`, but drop rows where any required column in `columns` is null."""
    required = [column for column in columns if column not in TYPED_STAGING.optional]
    return typed_rows(staging, columns, keep).filter(all_not_null(required))


def staging_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every staging row cleaned and typed, without the source system's ids."""
    return typed_rows(read_staging(spark, data_dir))
