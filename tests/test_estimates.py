"""Tests that sketch-based estimates stay within their stated error bounds."""

from __future__ import annotations

from bisect import bisect_left, bisect_right

import pytest

from tests.comparison import fetch_sql_rows
from tillhouse.definitions import expand_includes
from tillhouse.quality.estimates import (
    approx_dimension_sizes,
    approx_frequent_products,
    frequent_product_names,
)
from tillhouse.reports.stores import approx_active_customers, approx_check_quantiles
from tillhouse.schema.members import ALL_DIMENSIONS


@pytest.fixture(params=["large_dir", "odd_dir", "empty_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_dimension_sizes(spark, data_dir):
    count_exprs = ", ".join(
        f"[count(*) FILTER (has_{dimension.name}),"
        f" count(DISTINCT {dimension.id_column}) FILTER (has_{dimension.name})]"
        for dimension in ALL_DIMENSIONS
    )
    (exact_counts,) = fetch_sql_rows(
        expand_includes(f"SELECT {count_exprs} FROM ${{plans/keyed_rows}}"), data_dir
    )

    estimates = {
        row.kind: row[1:] for row in approx_dimension_sizes(spark, data_dir).collect()
    }

    assert estimates == {
        dimension.name: (row_count, pytest.approx(distinct_count, rel=0.05))
        for dimension, (row_count, distinct_count) in zip(ALL_DIMENSIONS, exact_counts)
    }


def test_active_customers(spark, data_dir):
    exact_counts = fetch_sql_rows(
        """SELECT country, year(sale_date) AS y, month(sale_date) AS m, count(*),
            count(DISTINCT customer_id)
        FROM wh_sales_fact JOIN wh_store ON wh_store.id = store_id
        GROUP BY country, ROLLUP (y, m)""",
        data_dir,
    )
    assert {
        row[:3]: row[3:] for row in approx_active_customers(spark, data_dir).collect()
    } == {row[:3]: (row[3], pytest.approx(row[4], rel=0.05)) for row in exact_counts}


def test_sale_percentiles(spark, data_dir):
    sql = "SELECT store_id, list(total_price ORDER BY total_price) FROM wh_sales_fact GROUP BY ALL"
    prices_by_store = dict(fetch_sql_rows(sql, data_dir))

    report = approx_check_quantiles(spark, data_dir).collect()

    assert len(report) == len(prices_by_store)
    for store_id, count, *estimates in report:
        prices = prices_by_store[store_id]
        assert count == len(prices)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates, strict=True):
            assert estimate in prices
            assert bisect_left(prices, estimate) <= (quantile + 0.002) * count
            assert bisect_right(prices, estimate) >= (quantile - 0.002) * count


def test_frequent_products(spark, data_dir):
    sql = "SELECT trim(product_name, ' ') AS n, count(*) FROM input_csv WHERE n <> '' GROUP BY n"
    exact_counts = dict(fetch_sql_rows(sql, data_dir))
    total = sum(exact_counts.values())

    report = approx_frequent_products(spark, data_dir).collect()

    frequent_names = {
        name for name, count in exact_counts.items() if count >= 0.005 * total
    }
    assert frequent_names <= {row.product_name for row in report}
    for name, estimate, total_rows in report:
        assert total_rows == total
        assert exact_counts[name] >= 0.004 * total
        assert abs(estimate - exact_counts[name]) <= 0.001 * total


def test_frequent_products_when_cardinality_exceeds_sketch_capacity(spark):
    name_expr = "if(id % 200 = 0, 'frequent', if(id % 260 = 1, 'rarer', string(id)))"
    staging_df = spark.range(0, 1_000_000, numPartitions=7).selectExpr(
        f"{name_expr} AS product_name"
    )
    assert frequent_product_names(staging_df).collect() == [
        ("frequent", pytest.approx(5000, abs=1000), 1_000_000)
    ]
