SELECT DATE '2024-01-01' AS as_of_date, customer_id,
    first_name || ' ' || last_name AS customer_name, country AS customer_country,
    sum(total_price)::DECIMAL(18, 2) AS total_purchase_amount, count(*) AS orders_count,
    sum(sale_quantity)::BIGINT AS total_items_bought
FROM wh_sales_fact JOIN wh_customer c ON c.id = customer_id
GROUP BY ALL
ORDER BY total_purchase_amount DESC, orders_count DESC, customer_id
LIMIT 10
