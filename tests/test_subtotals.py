"""Tests store subtotals against a pure-Python reference on rows that violate constraints."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import date
from decimal import Decimal
from itertools import product

import pytest

from tests.comparison import collect_row_counts
from tests.sessions import CLUSTER_LIKE_CONF, with_settings
from tillhouse.reports.stores import subtotals_by_location

# Synthetic stores with duplicate or null IDs and empty or null locations.
STORES = [
    ("Peru", "Lima", 1),
    ("Peru", "Lima", 1),
    ("Peru", "Lima", 2),
    ("Chile", "Lima", 2),
    ("Peru", None, 3),
    (None, None, 4),
    ("", "", 5),
    ("Peru", "Cusco", None),
    ("Cuba", "Havana", 6),
]

DAYS = [date(2021, 3, 1), date(2022, 3, 1), None]

SALES = [
    (store, customer, day, Decimal(n - 9) / 4, n % 7 - 1)
    for n, (store, customer, day) in enumerate(
        product([1, 2, 3, 4, 5, 404, None], [7, 8, None], DAYS)
    )
    for _ in range(n % 4)
] + [(6, 9, DAYS[0], None, None)]


def total(values: tuple) -> Decimal | int | None:
    non_null_values = [value for value in values if value is not None]
    return sum(non_null_values) if non_null_values else None


def expected_subtotals() -> Counter:
    groups = defaultdict(list)
    for (store, customer, day, price, quantity), location in product(SALES, STORES):
        if store is not None and store == location[-1]:
            for by_year, depth in product((False, True), range(4)):
                year = day.year if by_year and day else None
                groups[by_year, year, location[:depth]].append(
                    (customer, price, quantity)
                )

    row_counts = Counter()
    for (_, year, location), sales in groups.items():
        customers, prices, quantities = zip(*sales)
        depth = max(
            (level for level, key in enumerate(location, 1) if key is not None),
            default=0,
        )
        keys = (
            ("total", "country", "city", "store")[depth],
            year,
            *location,
            None,
            None,
            None,
        )[:5]
        row_counts[
            (*keys, total(prices), len(sales), total(quantities), len(set(customers)))
        ] += 1
    return row_counts


@pytest.mark.parametrize(
    "settings", [{}, CLUSTER_LIKE_CONF], ids=["broadcast", "shuffled"]
)
def test_null_keys_and_duplicate_stores_follow_join_semantics(
    spark, tmp_path, settings
):
    def make_parquet_df(name: str, rows: list[tuple], schema: str):
        spark.createDataFrame(rows, schema).coalesce(2).write.parquet(
            str(tmp_path / name)
        )
        return spark.read.parquet(str(tmp_path / name))

    stores_df = make_parquet_df(
        "stores", STORES, "store_country string, store_city string, store_id bigint"
    )
    key_schema = "store_id bigint, customer_id bigint, sale_date date"
    sales_df = make_parquet_df(
        "sales", SALES, f"{key_schema}, total_price decimal(12,2), sale_quantity int"
    )

    with with_settings(spark, settings):
        assert (
            collect_row_counts(subtotals_by_location(sales_df, stores_df))
            == expected_subtotals()
        )
        assert not collect_row_counts(
            subtotals_by_location(sales_df.limit(0), stores_df)
        )
