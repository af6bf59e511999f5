SELECT DATE '2024-01-01' AS as_of_date, year(sale_date)::INT AS year, month(sale_date)::INT AS month,
    sum(total_price)::DECIMAL(18, 2) AS total_revenue, count(*) AS orders_count,
    sum(sale_quantity)::BIGINT AS total_items_sold
FROM wh_sales_fact
GROUP BY ALL
