SELECT
    row_number() OVER (
        ORDER BY sale_date, c.id, seller_id, store_id, product_id, sale_quantity, sale_total_price
    ) AS id,
    c.id AS customer_id, seller_id, store_id, product_id, sale_date, sale_quantity,
    sale_total_price AS total_price
FROM ${plans/row_grain_customers} c
JOIN ${plans/row_grain_pets} p ON p.id = c.customer_pet_id
JOIN ${plans/keyed_rows} s
    ON (p.type, p.name, p.breed, p.category)
        = (customer_pet_type, customer_pet_name, customer_pet_breed, pet_category)
    AND (c.first_name, c.last_name, c.age, c.email, c.country)
        = (customer_first_name, customer_last_name, customer_age, customer_email, customer_country)
    AND c.postal_code IS NOT DISTINCT FROM customer_postal_code
WHERE is_complete
