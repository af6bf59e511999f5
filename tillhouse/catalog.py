"""Registry of reports the CLI can run by name. Reports read from a lake and never modify it."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tillhouse.plans import history, merge
from tillhouse.predictive import (
    anomalies,
    categories,
    forecast,
    recommendations,
    regression,
    repeat_purchase,
    segments,
)
from tillhouse.quality import (
    cells,
    duplicates,
    estimates,
    extracts,
    keys,
    reconciliation,
    rows,
)
from tillhouse.reports import copurchase, customers, products, sellers, stores

Report = Callable[[SparkSession, str], DataFrame]

_DATA_QUALITY_REPORTS: tuple[Report, ...] = (
    extracts.dq_malformed_records,
    cells.dq_staging_profile,
    cells.dq_not_null,
    cells.dq_cast_reject,
    cells.dq_rejection_reasons,
    rows.dq_unresolved_keys,
    rows.dq_repeated_sales,
    rows.dq_pet_fanout,
    rows.dq_source_id_conflicts,
    estimates.approx_dimension_sizes,
    estimates.approx_frequent_products,
    duplicates.customer_identity_clusters,
    duplicates.supplier_duplicate_groups,
    merge.staging_key_lookup,
    merge.dim_product_id_remap,
    keys.dq_unique,
    keys.dq_foreign_key,
    keys.dq_warehouse_constraints,
    reconciliation.dq_mart_reconciliation,
    reconciliation.load_audit,
)

_ANALYSIS_REPORTS: tuple[Report, ...] = (
    history.customer_history,
    customers.customer_rfm,
    customers.cohort_retention,
    customers.pet_category_sales,
    products.top_products_per_category_quarter,
    products.category_monthly_growth,
    products.product_abc,
    products.stock_expiry_risk,
    sellers.seller_ranking,
    stores.store_sales_rollup,
    stores.store_rolling_revenue,
    stores.approx_active_customers,
    stores.approx_check_quantiles,
    copurchase.products_bought_together,
    copurchase.product_copurchase_rank,
)

_MODEL_REPORTS: tuple[Report, ...] = (
    regression.units_sold_regression,
    segments.customer_segments,
    repeat_purchase.repeat_purchase_model,
    forecast.category_revenue_forecast,
    recommendations.product_recommendations,
    categories.product_category_classifier,
    anomalies.sale_anomaly_scores,
)

# Forward-looking reports that take an as-of date as their third argument.
DATED_REPORTS = {
    products.stock_expiry_risk,
    repeat_purchase.repeat_purchase_model,
    forecast.category_revenue_forecast,
    recommendations.product_recommendations,
}

REPORTS = {
    report.__name__: report
    for report in (*_DATA_QUALITY_REPORTS, *_ANALYSIS_REPORTS, *_MODEL_REPORTS)
}
