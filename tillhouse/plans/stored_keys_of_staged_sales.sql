WITH products AS ${plans/product_id_matches}
SELECT s.id AS source_id,
    (
        SELECT min(c.id) FROM wh_customer c JOIN wh_customer_pet p ON p.id = c.customer_pet_id
        WHERE (c.first_name, c.last_name, c.age, c.email, c.country) = (
                customer_first_name, customer_last_name, customer_age, customer_email,
                customer_country
            )
            AND c.postal_code IS NOT DISTINCT FROM customer_postal_code
            AND (p.type, p.name, p.breed, p.category)
                = (customer_pet_type, customer_pet_name, customer_pet_breed, pet_category)
    ) AS customer_id,
    (
        SELECT min(e.id) FROM wh_seller e
        WHERE (e.first_name, e.last_name, e.email, e.country)
                = (seller_first_name, seller_last_name, seller_email, seller_country)
            AND e.postal_code IS NOT DISTINCT FROM seller_postal_code
    ) AS seller_id,
    (
        SELECT min(t.id) FROM wh_store t
        WHERE (t.name, t.location, t.city, t.country, t.phone, t.email)
                = (store_name, store_location, store_city, store_country, store_phone, store_email)
            AND t.state IS NOT DISTINCT FROM store_state
    ) AS store_id,
    (SELECT min(old_id) FROM products WHERE new_id = s.product_id) AS product_id,
    sale_date, sale_quantity, sale_total_price AS total_price
FROM ${plans/keyed_rows} s
WHERE is_complete
