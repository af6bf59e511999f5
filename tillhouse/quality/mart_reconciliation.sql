WITH totals (table_name, mart_rows, revenue, orders) AS (
    SELECT 'dm_revenue_by_category', count(*), sum(total_revenue), sum(sales_count)
    FROM ${marts/revenue_by_category}
    UNION ALL SELECT 'dm_sales_monthly_trend', count(*), sum(total_revenue), sum(orders_count)
    FROM ${marts/sales_monthly_trend}
    UNION ALL SELECT 'dm_sales_yearly_trend', count(*), sum(total_revenue), sum(orders_count)
    FROM ${marts/sales_yearly_trend}
    UNION ALL SELECT 'dm_revenue_by_quarter', count(*), sum(total_revenue), sum(orders_count)
    FROM ${marts/revenue_by_quarter}
    UNION ALL SELECT 'dm_store_sales_distribution', count(*), sum(total_revenue), sum(orders_count)
    FROM ${marts/store_sales_distribution}
    UNION ALL SELECT 'dm_supplier_country_sales', count(*), sum(total_revenue), sum(orders_count)
    FROM ${marts/supplier_country_sales}
)
SELECT table_name, mart_rows, coalesce(revenue, 0)::DECIMAL(18, 2) AS total_revenue,
    coalesce(orders, 0)::BIGINT AS orders_count,
    ((SELECT coalesce(sum(total_price), 0) FROM wh_sales_fact) - total_revenue)::DECIMAL(18, 2)
        AS revenue_gap,
    (SELECT count(*) FROM wh_sales_fact) - orders_count AS orders_gap
FROM totals
