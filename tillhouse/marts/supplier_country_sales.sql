SELECT DATE '2024-01-01' AS as_of_date, country AS supplier_country,
    sum(total_price)::DECIMAL(18, 2) AS total_revenue, count(*) AS orders_count,
    sum(sale_quantity)::BIGINT AS total_items_sold
FROM wh_sales_fact JOIN wh_product p ON p.id = product_id JOIN wh_supplier s ON s.id = supplier_id
GROUP BY ALL
