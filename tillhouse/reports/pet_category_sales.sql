SELECT *,
    total_revenue / nullif(sum(total_revenue) OVER (PARTITION BY pet_type), 0) AS revenue_share
FROM (
    SELECT pet.type AS pet_type, p.category AS product_category,
        sum(total_price)::DECIMAL(18, 2) AS total_revenue, count(*) AS orders_count,
        count(DISTINCT customer_id) AS customers_count
    FROM wh_sales_fact
    JOIN wh_product p ON p.id = product_id
    JOIN wh_customer c ON c.id = customer_id
    LEFT JOIN wh_customer_pet pet ON pet.id = customer_pet_id
    GROUP BY ALL
)
