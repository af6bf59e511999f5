"""Validate primary key, NOT NULL and foreign key constraints as a database would on insert.

All rules of one kind are checked together, so the number of shuffles does not grow with the number
of tables. Violations reference a rule by its `number`.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from functools import partial
from itertools import chain
from typing import NamedTuple

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.cleaning import all_not_null
from tillhouse.operators.frames import create_literal_df, union_all
from tillhouse.runtime.session import run_concurrently
from tillhouse.schema.table import Table

NOT_NULL = "not_null"
PRIMARY_KEY = "primary_key"
FOREIGN_KEY = "foreign_key"

TableData = Mapping[Table, DataFrame]


class ConstraintError(ValueError):
    """Raised when rows to be written violate their tables' constraints."""


class Rule(NamedTuple):
    """A single-column constraint."""

    number: int
    table: Table
    column: str
    kind: str


def get_declared_rules(tables: Iterable[Table], kind: str | None = None) -> list[Rule]:
    """Return the constraints declared on `tables`, optionally filtered by `kind`."""
    constraints = []
    for table in tables:
        constraints += [(table, column, NOT_NULL) for column in table.required]
        constraints += (
            [(table, table.primary_key, PRIMARY_KEY)] if table.primary_key else []
        )
        constraints += [(table, column, FOREIGN_KEY) for column in table.foreign_keys]
    rules = (Rule(number, *constraint) for number, constraint in enumerate(constraints))
    return [rule for rule in rules if kind in (None, rule.kind)]


def count_violations(contents: TableData) -> dict[Rule, int]:
    """Return the number of rows that violate each declared rule.

    A primary key value that occurs n times counts as n - 1 violations.
    """

    def count_by_rule(check: Callable[[TableData], DataFrame]) -> list[Row]:
        return check(contents).groupBy("number").sum("count").collect()

    checks = (
        _find_null_violations,
        _count_duplicate_keys,
        _find_foreign_key_violations,
    )
    results = run_concurrently(
        _get_session(contents), [partial(count_by_rule, check) for check in checks]
    )
    violation_counts = dict(chain.from_iterable(results))
    return {
        rule: violation_counts.get(rule.number, 0)
        for rule in get_declared_rules(contents)
    }


def constraint_report(contents: TableData) -> DataFrame:
    """Return the result of `count_violations` as a DataFrame."""
    violations = count_violations(contents)
    return create_literal_df(
        _get_session(contents),
        (
            (rule.table.name, rule.column, rule.kind, count)
            for rule, count in violations.items()
        ),
        table_name="string",
        column_name="string",
        rule="string",
        violations="bigint",
    )


def enforce_constraints(contents: TableData) -> None:
    """Raise a `ConstraintError` listing every violated rule, if there are any."""
    errors = [
        f"{rule.table.name}.{rule.column} {rule.kind}: {count} rows"
        for rule, count in count_violations(contents).items()
        if count
    ]
    if errors:
        raise ConstraintError("; ".join(errors))


def find_orphan_keys(contents: TableData) -> DataFrame:
    """Return each foreign key value missing from its parent table, with its child row count."""
    orphan_keys = _find_foreign_key_violations(contents)
    rules_df = create_literal_df(
        orphan_keys.sparkSession,
        (
            (rule.number, rule.table.lake_name, rule.column)
            for rule in get_declared_rules(contents, FOREIGN_KEY)
        ),
        number="int",
        child_table="string",
        child_column="string",
    )
    return orphan_keys.join(rules_df, "number").selectExpr(
        "child_table", "child_column", "value AS missing_id", "count AS child_rows"
    )


def _find_null_violations(contents: TableData) -> DataFrame:
    """Return one row with the rule `number` for each null value in a required column."""
    rules = get_declared_rules(contents, NOT_NULL)

    def find_nulls(table: Table) -> DataFrame:
        table_rules = (rule for rule in rules if rule.table is table)
        null_checks = ", ".join(
            f"if({rule.column} IS NULL, {rule.number}, NULL)" for rule in table_rules
        )
        invalid_rows = contents[table].filter(f"NOT {all_not_null(table.required)}")
        return invalid_rows.selectExpr(
            f"explode(array({null_checks})) AS number", "1L AS count"
        )

    return union_all(map(find_nulls, contents)).dropna()


def _count_duplicate_keys(contents: TableData) -> DataFrame:
    """Return the duplicate `count` for each bucket of 64 consecutive keys that has duplicates.

    Each task pre-aggregates a bucket into a 64-bit bitmap, keeping the shuffle small for dense keys.
    """
    keys = union_all(
        _select_non_null_values(contents, rule)
        for rule in get_declared_rules(contents, PRIMARY_KEY)
    )
    duplicate_counts = keys.groupBy("number", F.shiftright("value", 6)).agg(
        F.expr("count(*) - bit_count(bit_or(shiftleft(1L, int(value & 63)))) AS count")
    )
    return duplicate_counts.filter("count > 0")


def _find_foreign_key_violations(contents: TableData) -> DataFrame:
    """Count rows per orphaned foreign key `value`, aggregating before the join to avoid skew."""
    primary_keys = {
        rule.table: rule for rule in get_declared_rules(contents, PRIMARY_KEY)
    }
    parent_rules = {
        rule: primary_keys[rule.table.foreign_keys[rule.column]]
        for rule in get_declared_rules(contents, FOREIGN_KEY)
    }
    child_keys = union_all(
        _select_non_null_values(contents, rule).withColumn(
            "target", F.lit(parent_rule.number)
        )
        for rule, parent_rule in parent_rules.items()
    )
    parent_keys = union_all(
        _select_non_null_values(contents, parent_rule)
        for parent_rule in dict.fromkeys(parent_rules.values())
    )
    key_counts = child_keys.groupBy("number", "target", "value").count()
    return key_counts.join(
        parent_keys.toDF("target", "value"), ["target", "value"], "left_anti"
    )


def _get_session(contents: TableData) -> SparkSession:
    return next(iter(contents.values())).sparkSession


def _select_non_null_values(contents: TableData, rule: Rule) -> DataFrame:
    values = contents[rule.table].selectExpr(
        f"{rule.number} AS number", f"{rule.column} AS value"
    )
    return values.filter("value IS NOT NULL")
