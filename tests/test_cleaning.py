"""Tests for parsing raw strings into typed values."""

from __future__ import annotations

import itertools
import re
from datetime import date
from decimal import ROUND_HALF_UP, Decimal

import pytest

from tests.sessions import with_settings
from tests.tables import make_df
from tillhouse.functions.cleaning import parse_as

# The malformed values are synthetic test data.
CASES = {
    "string": {
        " a ": "a",
        "": "",
        "  ": "",
        "a\t": "a\t",
        "\xa0a": "\xa0a",
        "NULL": "NULL",
    },
    "int": {
        **{"+5": 5, "007": 7, "2.": 2, ".5": 0, "-.5": 0, "-3.7": -3, " 12\t": 12},
        **{"2147483647.9": 2**31 - 1, "-2147483648": -(2**31), "0" * 50 + "1": 1},
        **dict.fromkeys(
            ["", "-", ".", "1e3", "1,200", "2147483648", "\x011", "1 2", "\xa01", "٣"]
        ),
    },
    "decimal(10,2)": {
        **{
            "2.345": Decimal("2.35"),
            "-2.345": Decimal("-2.35"),
            "1.25E+01": Decimal("12.5"),
        },
        **{"\t.5\n": Decimal("0.5"), "2.": 2, "0e999": 0, "1e-999999999999": 0},
        **{"1." + "4" * 60: Decimal("1.44"), "99999999.994": Decimal("99999999.99")},
        **dict.fromkeys(
            ["", "99999999.995", "1e999999999999", "NaN", "$1", "1d", "e1", "0x1"]
        ),
    },
    "decimal(2,1)": {"4.95": 5, "9.94": Decimal("9.9"), "9.95": None},
    "date": {
        **dict.fromkeys(
            ["1/2/2021", "01/2/2021", "1/02/2021", " 01/02/2021 "], date(2021, 1, 2)
        ),
        **{
            "2/29/2024": date(2024, 2, 29),
            "1/1/0001": date.min,
            "12/31/9999": date.max,
        },
        **dict.fromkeys(
            ["2/29/2023", "13/1/2021", "0/1/2021", "1/2/21", "1/1/0000", "2021-01-02"]
        ),
        **dict.fromkeys(
            ["", "1/2/2021\t", "1/2/2021 10:00", "001/2/2021", "1/2/+2021"]
        ),
    },
}


def parse_cells(spark, cells, sql_type, optional=False) -> dict:
    df = make_df(spark, ((cell,) for cell in cells), cell="string")
    return dict(df.selectExpr("cell", parse_as("cell", sql_type, optional)).collect())


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("sql_type", CASES)
def test_parsing_is_identical_with_and_without_ansi_mode(spark, sql_type, ansi):
    expected = CASES[sql_type] | {None: None}
    with with_settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert parse_cells(spark, expected, sql_type) == expected


def test_empty_optional_string_is_null(spark):
    expected = {"": None, "  ": None, "\t": "\t", " 10115 ": "10115"}
    assert parse_cells(spark, expected, "string", optional=True) == expected


def test_numeric_parsing_matches_reference_on_short_strings(spark):
    cells = ["".join(chars) for chars in itertools.product("059.-+e \t", repeat=4)]
    number_pattern = r"\s*[+-]?(\d+\.?\d*|\.\d+)"

    def parse_int(cell):
        return (
            int(Decimal(cell)) if re.fullmatch(number_pattern + r"\s*", cell) else None
        )

    def parse_rating(cell):
        if re.fullmatch(number_pattern + r"(e[+-]?\d+)?\s*", cell) and abs(
            Decimal(cell)
        ) < Decimal("9.95"):
            return Decimal(cell).quantize(Decimal("0.1"), ROUND_HALF_UP)
        return None

    assert parse_cells(spark, cells, "int") == {cell: parse_int(cell) for cell in cells}
    assert parse_cells(spark, cells, "decimal(2,1)") == {
        cell: parse_rating(cell) for cell in cells
    }


def test_unsupported_type_is_rejected():
    with pytest.raises(ValueError, match="timestamp"):
        parse_as("cell", "timestamp")
