WITH rated AS (
    SELECT id AS product_id, name AS product_name, category AS product_category,
        rating::DECIMAL(4, 2) AS rating, reviews::BIGINT AS reviews_count
    FROM wh_product
)
SELECT DATE '2024-01-01' AS as_of_date, *
FROM (
    (
        SELECT 'highest' AS extreme_type, * FROM rated
        ORDER BY rating DESC, reviews_count DESC, product_id LIMIT 10
    )
    UNION ALL
    (SELECT 'lowest', * FROM rated ORDER BY rating, reviews_count DESC, product_id LIMIT 10)
)
