SELECT DATE '2024-01-01' AS as_of_date,
    year(sale_date)::INT AS year, quarter(sale_date)::INT AS quarter,
    sum(total_price)::DECIMAL(18, 2) AS total_revenue, count(*) AS orders_count
FROM wh_sales_fact
GROUP BY ALL
