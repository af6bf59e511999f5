WITH earners AS (
    SELECT product_id, sum(total_price)::DECIMAL(18, 2) AS total_revenue
    FROM wh_sales_fact
    GROUP BY ALL
    HAVING total_revenue > 0
)
SELECT *, row_number() OVER best_first AS place,
    sum(total_revenue) OVER best_first::DECIMAL(18, 2) AS cumulative_revenue,
    CASE
        WHEN cumulative_revenue - total_revenue < 0.80 * sum(total_revenue) OVER () THEN 'A'
        WHEN cumulative_revenue - total_revenue < 0.95 * sum(total_revenue) OVER () THEN 'B'
        ELSE 'C'
    END AS abc_class
FROM earners
WINDOW best_first AS (ORDER BY total_revenue DESC, product_id)
