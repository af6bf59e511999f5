"""Tests for rounding and undefined results in the sales measures."""

from __future__ import annotations

from decimal import Decimal

import pytest

from tests.tables import make_df
from tillhouse.functions.measures import (
    correlation,
    money_average,
    money_sum,
    quantity_average,
)


@pytest.mark.parametrize(
    ("total", "count", "mean"),
    [
        ("2.01", 2, "1.01"),
        ("-2.01", 2, "-1.01"),
        ("49999.96", 10**7, "0.01"),
        ("0.01", 3, "0.00"),
    ],
)
def test_money_average_rounds_to_six_then_two_decimal_places(spark, total, count, mean):
    totals_df = make_df(
        spark, [(Decimal(total), count)], total="decimal(18,2)", sales="bigint"
    )
    assert totals_df.select(money_average("total", "sales")).first()[0] == Decimal(mean)


@pytest.mark.parametrize(
    ("total", "count", "mean"), [(201, 200, "1.01"), (4999996, 10**9, "0.00")]
)
def test_quantity_average_rounds_once(spark, total, count, mean):
    totals_df = make_df(spark, [(total, count)], total="bigint", sales="bigint")
    assert totals_df.select(quantity_average("total", "sales")).first()[0] == Decimal(
        mean
    )


def test_money_sum_is_exact_beyond_double_precision(spark):
    amounts_df = spark.range(999_999).selectExpr("9999999999.99 AS amount")
    assert (
        amounts_df.select(money_sum("amount")).first()[0]
        == Decimal("9999999999.99") * 999_999
    )


@pytest.mark.parametrize(
    ("pairs", "expected"),
    [
        ([], None),
        ([(1, 2)], None),
        ([(1, 2), (1, 3)], None),
        ([(1, 2), (3, 2)], None),
        ([(1, 1), (2, 3), (3, 2)], pytest.approx(0.5)),
    ],
)
def test_correlation_is_null_when_undefined(spark, pairs, expected):
    df = make_df(spark, pairs, x="int", y="int")
    assert df.select(correlation("x", "y")).first()[0] == expected
