SELECT DATE '2024-01-01' AS as_of_date, product_id, name AS product_name,
    category AS product_category, sum(sale_quantity)::BIGINT AS total_units_sold,
    sum(total_price)::DECIMAL(18, 2) AS total_revenue, count(*) AS sales_count
FROM wh_sales_fact JOIN wh_product p ON p.id = product_id
GROUP BY ALL
ORDER BY total_units_sold DESC, total_revenue DESC, product_id
LIMIT 10
