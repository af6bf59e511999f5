SELECT *,
    (1 + 5 * (rank() OVER (ORDER BY last_sale_date) - 1) // count(*) OVER ())::INT AS recency_score,
    (1 + 5 * (rank() OVER (ORDER BY orders_count) - 1) // count(*) OVER ())::INT AS frequency_score,
    (1 + 5 * (rank() OVER (ORDER BY total_purchase_amount) - 1) // count(*) OVER ())::INT
        AS monetary_score
FROM (
    SELECT customer_id, max(sale_date) AS last_sale_date, count(*) AS orders_count,
        sum(total_price)::DECIMAL(18, 2) AS total_purchase_amount
    FROM wh_sales_fact
    GROUP BY ALL
)
