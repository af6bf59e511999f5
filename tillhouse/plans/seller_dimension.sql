SELECT DISTINCT seller_id AS id, seller_first_name AS first_name, seller_last_name AS last_name,
    seller_email AS email, seller_country AS country, seller_postal_code AS postal_code
FROM ${plans/keyed_rows}
WHERE has_seller
