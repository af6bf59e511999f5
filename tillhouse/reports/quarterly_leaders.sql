SELECT year(sale_date)::INT AS year, quarter(sale_date)::INT AS quarter,
    category AS product_category,
    row_number() OVER (
        PARTITION BY year, quarter, category
        ORDER BY sum(sale_quantity) DESC, sum(total_price) DESC, product_id
    )::INT AS place,
    product_id, name AS product_name, sum(sale_quantity)::BIGINT AS total_units_sold,
    sum(total_price)::DECIMAL(18, 2) AS total_revenue
FROM wh_sales_fact JOIN wh_product p ON p.id = product_id
GROUP BY year, quarter, category, product_id, name
QUALIFY place <= 10
