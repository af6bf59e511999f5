SELECT DATE '2024-01-01' AS as_of_date, id AS product_id, name AS product_name,
    category AS product_category, rating::DECIMAL(4, 2) AS avg_rating,
    reviews::BIGINT AS reviews_count
FROM wh_product
