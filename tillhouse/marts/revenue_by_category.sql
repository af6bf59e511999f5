SELECT DATE '2024-01-01' AS as_of_date, category AS product_category,
    sum(total_price)::DECIMAL(18, 2) AS total_revenue,
    sum(sale_quantity)::BIGINT AS total_units_sold, count(*) AS sales_count
FROM wh_sales_fact JOIN wh_product p ON p.id = product_id
GROUP BY ALL
