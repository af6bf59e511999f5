SELECT
    CASE grouping(country, city, store_id)
        WHEN 0 THEN 'store' WHEN 1 THEN 'city' WHEN 3 THEN 'country' ELSE 'total'
    END AS grain,
    year(sale_date)::INT AS year, country AS store_country, city AS store_city, store_id,
    sum(total_price)::DECIMAL(18, 2) AS total_revenue, count(*) AS orders_count,
    sum(sale_quantity)::BIGINT AS total_items_sold, count(DISTINCT customer_id) AS customers_count
FROM wh_sales_fact JOIN wh_store s ON s.id = store_id
GROUP BY ROLLUP (year), ROLLUP (country, city, store_id)
HAVING count(*) > 0
