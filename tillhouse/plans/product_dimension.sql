SELECT DISTINCT product_id AS id, product_name AS name, product_category AS category,
    product_price AS price, product_quantity AS available_quantity, product_weight AS weight,
    product_color AS color, product_size AS size, product_brand AS brand,
    product_material AS material, product_description AS description, product_rating AS rating,
    product_reviews AS reviews, product_release_date AS release_date,
    product_expiry_date AS expiry_date, supplier_id
FROM ${plans/keyed_rows}
WHERE has_product
