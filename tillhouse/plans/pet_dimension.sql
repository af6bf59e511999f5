SELECT DISTINCT customer_pet_id AS id, customer_pet_type AS type, customer_pet_name AS name,
    customer_pet_breed AS breed, pet_category AS category
FROM ${plans/keyed_rows}
WHERE has_pet
