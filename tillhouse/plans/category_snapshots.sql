SELECT as_of_date, category AS product_category,
    sum(total_price)::DECIMAL(18, 2) AS total_revenue,
    sum(sale_quantity)::BIGINT AS total_units_sold, count(*) AS sales_count
FROM wh_sales_fact
JOIN wh_product p ON p.id = product_id
JOIN (VALUES (DATE '2023-07-01'), (DATE '2023-08-01'), (DATE '2023-09-01')) runs (as_of_date)
    ON sale_date < as_of_date
GROUP BY ALL
