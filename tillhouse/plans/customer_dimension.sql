SELECT DISTINCT customer_id AS id, customer_first_name AS first_name,
    customer_last_name AS last_name, customer_age AS age, customer_email AS email,
    customer_country AS country, customer_postal_code AS postal_code, customer_pet_id
FROM ${plans/keyed_rows}
WHERE has_customer
