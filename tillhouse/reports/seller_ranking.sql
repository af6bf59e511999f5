SELECT *,
    rank() OVER (PARTITION BY seller_country ORDER BY total_revenue DESC) AS country_rank
FROM (
    SELECT s.id AS seller_id, first_name || ' ' || last_name AS seller_name,
        country AS seller_country, coalesce(sum(total_price), 0)::DECIMAL(18, 2) AS total_revenue,
        count(f.id) AS orders_count, count(DISTINCT customer_id) AS customers_count,
        round(round(
            ((sum(total_price) * 10000000)::HUGEINT // count(*))::DECIMAL(28) * 0.0000001, 6
        ), 2)::DECIMAL(18, 2) AS avg_check
    FROM wh_seller s LEFT JOIN wh_sales_fact f ON f.seller_id = s.id
    GROUP BY 1, 2, 3
)
