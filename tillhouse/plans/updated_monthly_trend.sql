WITH merged AS ${plans/upserted_fact},
changed AS (SELECT * FROM merged WHERE message_id IS NOT NULL),
touched_months AS (
    SELECT date_trunc('month', sale_date) FROM changed
    UNION SELECT date_trunc('month', sale_date) FROM wh_sales_fact SEMI JOIN changed USING (id)
)
SELECT year(sale_date)::INT AS year, month(sale_date)::INT AS month,
    sum(total_price)::DECIMAL(18, 2) AS total_revenue, count(*) AS orders_count,
    sum(sale_quantity)::BIGINT AS total_items_sold,
    bool_or(date_trunc('month', sale_date) IN (FROM touched_months)) AS touched
FROM merged
GROUP BY 1, 2
