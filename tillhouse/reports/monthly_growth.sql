WITH sold AS (
    SELECT category, date_trunc('month', sale_date) AS period, sum(total_price) AS revenue
    FROM wh_sales_fact JOIN wh_product p ON p.id = product_id
    GROUP BY ALL
),
gapless AS (
    SELECT category, period, coalesce(revenue, 0) AS revenue
    FROM (SELECT DISTINCT category FROM sold)
    CROSS JOIN (
        SELECT unnest(generate_series(min(period), max(period), INTERVAL 1 MONTH)) AS period
        FROM sold
    )
    LEFT JOIN sold USING (category, period)
)
SELECT g.category AS product_category, year(g.period)::INT AS year, month(g.period)::INT AS month,
    g.revenue::DECIMAL(18, 2) AS total_revenue,
    sum(g.revenue) OVER (PARTITION BY g.category, year ORDER BY month)::DECIMAL(18, 2)
        AS year_to_date_revenue,
    if(m.revenue > 0, (g.revenue - m.revenue) / m.revenue, NULL) AS month_growth,
    if(y.revenue > 0, (g.revenue - y.revenue) / y.revenue, NULL) AS year_growth
FROM gapless g
LEFT JOIN gapless m ON m.category = g.category AND m.period = g.period - INTERVAL 1 MONTH
LEFT JOIN gapless y ON y.category = g.category AND y.period = g.period - INTERVAL 1 YEAR
