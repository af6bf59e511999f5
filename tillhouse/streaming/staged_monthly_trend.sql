SELECT year(sale_date)::INT AS year, month(sale_date)::INT AS month,
    sum(sale_total_price)::DECIMAL(18, 2) AS total_revenue, count(*) AS orders_count,
    sum(sale_quantity)::BIGINT AS total_items_sold
FROM ${plans/typed_cells}
WHERE is_complete
GROUP BY ALL
