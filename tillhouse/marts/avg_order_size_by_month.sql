SELECT DATE '2024-01-01' AS as_of_date, year(sale_date)::INT AS year, month(sale_date)::INT AS month,
    round(round(
        ((sum(total_price) * 10000000)::HUGEINT // count(*))::DECIMAL(28) * 0.0000001, 6
    ), 2)::DECIMAL(18, 2) AS avg_order_value,
    round((sum(sale_quantity) * 1000 // count(*))::DECIMAL(30) * 0.001, 2)::DECIMAL(18, 2)
        AS avg_items_per_order
FROM wh_sales_fact
GROUP BY ALL
