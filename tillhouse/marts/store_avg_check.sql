SELECT DATE '2024-01-01' AS as_of_date, store_id, name AS store_name, city AS store_city,
    country AS store_country,
    round(round(
        ((sum(total_price) * 10000000)::HUGEINT // count(*))::DECIMAL(28) * 0.0000001, 6
    ), 2)::DECIMAL(18, 2) AS avg_check,
    count(*) AS orders_count
FROM wh_sales_fact JOIN wh_store s ON s.id = store_id
GROUP BY ALL
