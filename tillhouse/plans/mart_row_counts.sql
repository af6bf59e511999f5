SELECT DATE '2024-01-01' AS as_of_date, *
FROM (
    SELECT 'dm_top10_products', count(*)
    FROM ${marts/top_products}
    UNION ALL SELECT 'dm_revenue_by_category', count(*)
    FROM ${marts/revenue_by_category}
    UNION ALL SELECT 'dm_product_rating_reviews', count(*)
    FROM ${marts/product_rating_reviews}
    UNION ALL SELECT 'dm_top10_customers', count(*)
    FROM ${marts/top_customers}
    UNION ALL SELECT 'dm_customer_country_distribution', count(*)
    FROM ${marts/customer_country_distribution}
    UNION ALL SELECT 'dm_customer_avg_check', count(*)
    FROM ${marts/customer_avg_check}
    UNION ALL SELECT 'dm_sales_monthly_trend', count(*)
    FROM ${marts/sales_monthly_trend}
    UNION ALL SELECT 'dm_sales_yearly_trend', count(*)
    FROM ${marts/sales_yearly_trend}
    UNION ALL SELECT 'dm_revenue_by_quarter', count(*)
    FROM ${marts/revenue_by_quarter}
    UNION ALL SELECT 'dm_avg_order_size_by_month', count(*)
    FROM ${marts/avg_order_size_by_month}
    UNION ALL SELECT 'dm_top5_stores', count(*)
    FROM ${marts/top_stores}
    UNION ALL SELECT 'dm_store_sales_distribution', count(*)
    FROM ${marts/store_sales_distribution}
    UNION ALL SELECT 'dm_store_avg_check', count(*)
    FROM ${marts/store_avg_check}
    UNION ALL SELECT 'dm_top5_suppliers', count(*)
    FROM ${marts/top_suppliers}
    UNION ALL SELECT 'dm_supplier_avg_price', count(*)
    FROM ${marts/supplier_avg_price}
    UNION ALL SELECT 'dm_supplier_country_sales', count(*)
    FROM ${marts/supplier_country_sales}
    UNION ALL SELECT 'dm_product_rating_extremes', count(*)
    FROM ${marts/product_rating_extremes}
    UNION ALL SELECT 'dm_rating_sales_correlation', count(*)
    FROM ${marts/rating_sales_correlation}
    UNION ALL SELECT 'dm_top_reviewed_products', count(*)
    FROM ${marts/top_reviewed_products}
) counts (table_name, row_count)
