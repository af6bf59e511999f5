SELECT DATE '2024-01-01' AS as_of_date, country AS store_country, city AS store_city,
    sum(total_price)::DECIMAL(18, 2) AS total_revenue, count(*) AS orders_count,
    sum(sale_quantity)::BIGINT AS total_items_sold
FROM wh_sales_fact JOIN wh_store s ON s.id = store_id
GROUP BY ALL
