WITH days AS (
    SELECT store_id,
        unnest(generate_series(min(sale_date), max(sale_date), INTERVAL 1 DAY))::DATE AS sale_date
    FROM wh_sales_fact
    GROUP BY store_id
),
daily AS (
    SELECT store_id, sale_date, coalesce(sum(total_price), 0)::DECIMAL(18, 2) AS total_revenue,
        count(id) AS orders_count
    FROM days LEFT JOIN wh_sales_fact USING (store_id, sale_date)
    GROUP BY ALL
)
SELECT *,
    sum(total_revenue) OVER (by_day RANGE INTERVAL 6 DAYS PRECEDING)::DECIMAL(18, 2) AS revenue_7d,
    sum(total_revenue) OVER (by_day RANGE INTERVAL 27 DAYS PRECEDING)::DECIMAL(18, 2) AS revenue_28d
FROM daily
WINDOW by_day AS (PARTITION BY store_id ORDER BY sale_date)
