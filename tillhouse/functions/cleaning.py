"""Parse string columns into typed values. Unparseable values become null instead of raising.

Spark's built-in casts are more permissive than the extract format (control characters as padding,
signed years) and depend on the session's ANSI mode, so each cast is guarded by a regex.

These functions take and return SQL strings for `selectExpr` and `where`: building a fifty-column
projection this way is about ten times faster than building it from `Column` objects.
"""

from __future__ import annotations

from collections.abc import Iterable

_MANTISSA = r"[+-]?(\d++\.?\d*+|\.\d++)"
_ZERO = r"[+-]?(0++\.?0*+|\.0++)[eE][+-]?\d++"

# Longer exponents overflow or underflow, and expanding them digit by digit would stall a task.
_ORDINARY_EXPONENT = r"[eE][+-]?0*\d{1,5}"
_UNDERFLOW_EXPONENT = r"[eE]-0*+\d{6,}"


def _is_number(column: str, pattern: str) -> str:
    return rf"{column} RLIKE r'\A\s*+({pattern})\s*+\z'"


def trim_spaces(column: str) -> str:
    """Trim leading and trailing spaces, preserving other whitespace."""
    return f"trim({column})"


def trim_to_null(column: str) -> str:
    """Trim spaces and convert empty strings to null."""
    return f"nullif(trim({column}), '')"


def to_int(column: str) -> str:
    """Parse digits with an optional sign and decimal point, truncating to int: `-3.7` gives -3."""
    has_integer_part = _is_number(column, r"[+-]?\d++\.?\d*+")
    return f"""CASE
        WHEN {has_integer_part} THEN try_cast(substring_index({column}, '.', 1) AS int)
        WHEN {_is_number(column, _MANTISSA)} THEN 0
    END"""


def to_decimal(column: str, sql_type: str) -> str:
    """Parse a number with an optional exponent as `sql_type`, rounding half away from zero."""
    is_castable = _is_number(column, f"{_MANTISSA}({_ORDINARY_EXPONENT})?")
    is_zero = _is_number(column, f"{_ZERO}|{_MANTISSA}{_UNDERFLOW_EXPONENT}")
    return f"""coalesce(
        CASE WHEN {is_castable} THEN try_cast({column} AS {sql_type}) END,
        CASE WHEN {is_zero} THEN CAST(0 AS {sql_type}) END
    )"""


def to_date(column: str) -> str:
    """Parse a valid month/day/year date. Leading zeros in the month and day are optional.

    Rearranging the string for a plain cast is twice as fast as parsing with a date pattern, and
    does not depend on the session time zone.
    """
    year = f"right(trim({column}), 4)"
    month_and_day = f"replace(substring_index(trim({column}), '/', 2), '/', '-')"
    return rf"""CASE
        WHEN {column} RLIKE r'\A *+\d\d?/\d\d?/(?!0000)\d{{4}} *+\z'
        THEN try_cast(concat({year}, '-', {month_and_day}) AS date)
    END"""


def parse_as(column: str, sql_type: str, nullable: bool = False) -> str:
    """Parse a column as `sql_type`. String columns keep empty strings unless `nullable` is set."""
    if sql_type == "string":
        return trim_to_null(column) if nullable else trim_spaces(column)
    if sql_type == "int":
        return to_int(column)
    if sql_type == "date":
        return to_date(column)
    if sql_type.startswith("decimal"):
        return to_decimal(column, sql_type)
    raise ValueError(f"cannot read a text cell as {sql_type}")


def all_not_null(columns: Iterable[str]) -> str:
    """Build a predicate that is true when all the columns are non-null."""
    return "(" + " AND ".join(f"{column} IS NOT NULL" for column in columns) + ")"


def with_pushdown_barrier(*named_expressions: str) -> str:
    """Project the expressions through a single-row generator to block predicate pushdown.

    Filters on the output columns stay above the generator, so values are not parsed twice. If the
    expressions use all input columns, codegen also splits them into a separate method, which keeps
    the generated code for wide rows under the JVM's method size limit for compilation.
    """
    return f"inline(array(struct({', '.join(named_expressions)})))"
