"""Helpers for comparing DataFrames with each other and with DuckDB query results."""

from __future__ import annotations

from collections import Counter
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import DataFrame

_DUCKDB_TO_SPARK_TYPES = {
    "varchar": "string",
    "integer": "int",
    "timestamp": "timestamp_ntz",
}


def run_sql(
    sql: str, data_dir: str | Path
) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Run `sql` in DuckDB on the tables in `data_dir` and return the result schema and rows."""
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            files = f"{table_path}/**/*.parquet" if table_path.is_dir() else table_path
            scan = f"read_parquet('{files}', hive_partitioning = false)"
            connection.sql(f"CREATE VIEW {table_path.stem} AS FROM {scan}")
        result = connection.sql(sql)
        types = (str(sql_type).lower() for sql_type in result.types)
        columns = [
            (name, _DUCKDB_TO_SPARK_TYPES.get(t, t))
            for name, t in zip(result.columns, types)
        ]
        return columns, result.fetchall()


def fetch_sql_rows(sql: str, data_dir: str | Path) -> list[tuple]:
    """Run `sql` in DuckDB on the tables in `data_dir` and return the rows."""
    return run_sql(sql, data_dir)[1]


def collect_row_counts(df: DataFrame) -> Counter:
    """Collect a DataFrame's rows into a multiset of tuples."""
    return Counter(map(tuple, df.collect()))


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str | Path) -> None:
    """Assert that column names, types and rows match the SQL result, with tolerance for doubles."""
    columns, expected = run_sql(sql, data_dir)
    assert df.dtypes == columns
    if all(sql_type != "double" for _, sql_type in columns):
        actual = collect_row_counts(df)
        expected_counts = Counter(expected)
        assert (
            list(actual - expected_counts)[:3],
            list(expected_counts - actual)[:3],
        ) == ([], [])
        return

    def sort_key(row: tuple) -> str:
        return repr(
            [
                value
                for value, (_, sql_type) in zip(row, columns)
                if sql_type != "double"
            ]
        )

    actual = sorted(map(tuple, df.collect()), key=sort_key)
    assert actual == [
        tuple(
            pytest.approx(v, rel=1e-9, abs=1e-12) if isinstance(v, float) else v
            for v in row
        )
        for row in sorted(expected, key=sort_key)
    ]
