"""Tests for predictive models using held-out data, exact solutions and degenerate inputs."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import timedelta
from decimal import Decimal
from functools import partial

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.comparison import collect_row_counts, fetch_sql_rows
from tests.tables import make_df, make_typed_row, write_tables
from tillhouse.marts.inputs import MartInputs
from tillhouse.predictive import forecast, repeat_purchase
from tillhouse.predictive.anomalies import sale_anomaly_scores, score_sales
from tillhouse.predictive.categories import (
    product_category_classifier,
    suggest_categories,
)
from tillhouse.predictive.regression import fit_units_sold, units_sold_regression
from tillhouse.predictive.segments import customer_segments
from tillhouse.schema.warehouse import PRODUCT, SALES_FACT
from tillhouse.sources.lake import Lake


@pytest.fixture(params=["sample_dir", "large_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def get_purchases_by_customer(data_dir: str, condition: str) -> dict[int, set[int]]:
    sql = f"""SELECT customer_id, list(product_id) FROM wh_sales_fact
        WHERE sale_quantity > 0 AND sale_date {condition} GROUP BY ALL"""
    return defaultdict(
        set,
        {
            customer_id: set(product_ids)
            for customer_id, product_ids in fetch_sql_rows(sql, data_dir)
        },
    )


def test_regression_matches_least_squares(spark, sample_dir):
    sql = """SELECT 1, rating::DOUBLE, ln(price), ln(1 + reviews), sum(sale_quantity) AS units
        FROM wh_sales_fact JOIN wh_product p ON p.id = product_id
        WHERE price > 0 AND reviews >= 0 GROUP BY p.id, rating, price, reviews HAVING units > 0"""
    observations = np.array(fetch_sql_rows(sql, sample_dir), dtype=float)
    response = np.log(observations[:, -1])
    coefficients, (residual,), *_ = np.linalg.lstsq(observations[:, :-1], response)
    r_squared = pytest.approx(1 - residual / len(response) / response.var())

    terms = ("intercept", "rating", "log_price", "log_reviews")
    assert units_sold_regression(spark, sample_dir).collect() == [
        (term, pytest.approx(value), len(response), r_squared)
        for term, value in zip(terms, coefficients)
    ]


def test_regression_returns_nulls_for_collinear_predictors(spark):
    columns = ("product_rating", "product_price", "product_reviews", "total_items_sold")
    rows = ((n % 5, n + 1, n, n % 7 + 1) for n in range(30))
    fit_df = fit_units_sold(make_df(spark, rows, **dict.fromkeys(columns, "int")))
    assert collect_row_counts(fit_df.drop("term")) == {(None, 30, None): 4}


def test_segments_have_low_within_cluster_variance(spark, data_dir):
    customers = np.array(customer_segments(spark, data_dir).collect(), dtype=float)
    _, recency, orders, amount, segment = customers.T
    sql = """SELECT customer_id, max(max(sale_date)) OVER () - max(sale_date), count(*),
        sum(total_price) FROM wh_sales_fact GROUP BY 1 ORDER BY 1"""
    assert (
        sorted(customers[:, :4].tolist())
        == np.array(fetch_sql_rows(sql, data_dir), float).tolist()
    )
    features = np.column_stack([recency, np.log(orders), np.log1p(amount.clip(0))])
    features = (features - features.mean(axis=0)) / features.std(axis=0)

    assert set(segment) == set(range(5))
    centroids = np.array(
        [features[segment == segment_id].mean(axis=0) for segment_id in range(5)]
    )
    nearest_centroid = ((features[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
    assert (nearest_centroid == segment).mean() >= 0.95
    assert ((features - centroids[segment.astype(int)]) ** 2).sum() <= 0.35 * (
        features**2
    ).sum()


def test_repeat_purchase_model_meets_auc_and_calibration_thresholds(spark, data_dir):
    scored_pdf = repeat_purchase.repeat_purchase_model(spark, data_dir).toPandas()
    cutoff = f"DATE '{repeat_purchase.DEFAULT_CUTOFF}'"
    sql = f"""SELECT customer_id, count(*) FILTER (sale_date < {cutoff}) AS past,
        bool_or(sale_date >= {cutoff}) FROM wh_sales_fact GROUP BY 1 HAVING past > 0"""
    actual_rows = scored_pdf[["customer_id", "past_orders", "bought_again"]].itertuples(
        index=False
    )
    assert sorted(actual_rows) == sorted(fetch_sql_rows(sql, data_dir))
    n_positive = scored_pdf.bought_again.sum()
    n_negative = (~scored_pdf.bought_again).sum()
    positive_ranks = scored_pdf.probability.rank()[scored_pdf.bought_again]

    assert (positive_ranks.sum() - n_positive * (n_positive + 1) / 2) / (
        n_positive * n_negative
    ) >= 0.78
    assert scored_pdf.probability.mean() == pytest.approx(
        scored_pdf.bought_again.mean(), abs=0.08
    )


def test_forecast_beats_seasonal_naive_baseline(spark, data_dir):
    sql = """SELECT category, sale_date, sum(total_price)
        FROM wh_sales_fact JOIN wh_product p ON p.id = product_id GROUP BY ALL"""
    revenue = {
        (category, (day - forecast.DEFAULT_CUTOFF).days): total
        for category, day, total in fetch_sql_rows(sql, data_dir)
    }

    report = forecast.category_revenue_forecast(spark, data_dir).collect()

    assert len(report) == 28 * len(
        {category for category, day_offset in revenue if day_offset < 0}
    )
    error = naive_error = 0
    for category, day, actual, predicted in report:
        day_offset = (day - forecast.DEFAULT_CUTOFF).days
        assert actual == revenue.get((category, day_offset), 0)
        error += abs(predicted - float(actual))
        naive_error += abs(revenue.get((category, day_offset % 7 - 7), 0) - actual)
    assert error <= naive_error
    recent_revenue = Counter()
    for (category, day_offset), total in revenue.items():
        recent_revenue[category] += total * (-forecast.LEVEL_DAYS <= day_offset < 0)
    assert set(+recent_revenue) <= {
        row.product_category for row in report if row.forecast_revenue
    }


def test_forecast_is_robust_to_single_outlier(spark, tmp_path):
    days = [forecast.DEFAULT_CUTOFF - timedelta(days_ago) for days_ago in range(1, 71)]
    sales = [make_typed_row(SALES_FACT, sale_date=day) for day in days]
    sales[20]["total_price"] = Decimal(100_000)
    folder = write_tables(
        tmp_path, {SALES_FACT: sales, PRODUCT: [make_typed_row(PRODUCT)]}
    )
    forecast_df = forecast.category_revenue_forecast(spark, folder)
    assert collect_row_counts(forecast_df.select("forecast_revenue")) == {(1.0,): 28}


def test_sales_on_or_after_cutoff_do_not_leak_into_predictions(spark, sample_dir):
    inputs = MartInputs(Lake(spark, sample_dir))
    models = {
        repeat_purchase.predict_repeat_purchases: repeat_purchase.DEFAULT_CUTOFF,
        partial(
            forecast.forecast_revenue, products=inputs.products
        ): forecast.DEFAULT_CUTOFF,
    }
    for model, cutoff in models.items():
        full_predictions, pre_cutoff_predictions = (
            [row[-1] for row in sorted(model(sales_df, cutoff=cutoff).collect())]
            for sales_df in (
                inputs.sales,
                inputs.sales.where(F.col("sale_date") < cutoff),
            )
        )
        assert full_predictions == pytest.approx(pre_cutoff_predictions, rel=1e-6)


@pytest.mark.parametrize(
    ("tables", "accuracy"), [("sample_dir", 0.4), ("large_dir", 0.75)]
)
def test_category_classifier_meets_holdout_accuracy(spark, request, tables, accuracy):
    products_pdf = product_category_classifier(
        spark, request.getfixturevalue(tables)
    ).toPandas()
    test_pdf, train_pdf = (
        products_pdf[products_pdf.role == split] for split in ("test", "train")
    )

    assert (test_pdf.predicted_category == test_pdf.product_category).mean() >= accuracy
    assert set(products_pdf.predicted_category) <= set(train_pdf.product_category)


def test_holdout_labels_do_not_leak_into_predictions(spark, sample_dir):
    products_df = Lake(spark, sample_dir).read(PRODUCT)
    masked_df = products_df.withColumn(
        "category", F.expr("if(id % 5 = 0, 'hidden', category)")
    )
    full_predictions, masked_predictions = (
        collect_row_counts(
            suggest_categories(df).select("product_id", "predicted_category")
        )
        for df in (products_df, masked_df)
    )
    assert full_predictions == masked_predictions


def test_flags_entry_errors_but_not_returns_or_wholesale_orders(spark):
    normal_sales = [(n % 40, 1 + n % 3, 10 * (1 + n % 3)) for n in range(2000)] + [
        (1, -2, -20)
    ]
    wholesale_sales = [(99, 60, 600)] * 80
    entry_errors = {(1, 2, 2000): "total_too_high", (2, 2, 0): "total_too_low"}
    entry_errors[3, 300, 3000] = "unusual_quantity"
    columns = ("product_id", "store_id", "customer_id", "sale_quantity", "total_price")
    rows = ((1, 1, *sale) for sale in (*normal_sales, *wholesale_sales, *entry_errors))

    scored_df = score_sales(
        make_df(spark, rows, **dict.fromkeys(columns, "int")),
        make_df(spark, [(1, 10)], product_id="int", product_price="int"),
    )

    anomalies = (
        scored_df.where("reason IS NOT NULL").select(*columns[2:], "reason").collect()
    )
    assert {row[:3]: row.reason for row in anomalies} == entry_errors


def test_flags_mistyped_totals_across_many_products_and_stores(spark, large_dir):
    sql = """SELECT s.id, total_price = 0 OR abs(total_price) >= 8 * abs(price * sale_quantity)
        FROM wh_sales_fact s JOIN wh_product p ON p.id = product_id"""
    scored_df = sale_anomaly_scores(spark, large_dir)
    flagged_ids = {
        row[0]
        for row in scored_df.where("reason IS NOT NULL").select("sale_id").collect()
    }
    confusion_matrix = Counter(
        (is_mistyped, sale_id in flagged_ids)
        for sale_id, is_mistyped in fetch_sql_rows(sql, large_dir)
    )
    assert confusion_matrix[True, False] <= 0.02 * confusion_matrix[True, True]
    assert confusion_matrix[False, True] <= 0.002 * confusion_matrix[False, False]
