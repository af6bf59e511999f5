SELECT DATE '2024-01-01' AS as_of_date, store_id, name AS store_name, city AS store_city,
    country AS store_country,
    sum(total_price)::DECIMAL(18, 2) AS total_revenue, count(*) AS orders_count,
    sum(sale_quantity)::BIGINT AS total_items_sold
FROM wh_sales_fact JOIN wh_store s ON s.id = store_id
GROUP BY ALL
ORDER BY total_revenue DESC, orders_count DESC, store_id
LIMIT 5
