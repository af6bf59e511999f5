SELECT DATE '2024-01-01' AS as_of_date, customer_id,
    first_name || ' ' || last_name AS customer_name, country AS customer_country,
    round(round(
        ((sum(total_price) * 10000000)::HUGEINT // count(*))::DECIMAL(28) * 0.0000001, 6
    ), 2)::DECIMAL(18, 2) AS avg_check,
    count(*) AS orders_count
FROM wh_sales_fact JOIN wh_customer c ON c.id = customer_id
GROUP BY ALL
