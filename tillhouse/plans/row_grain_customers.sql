SELECT
    row_number() OVER (
        ORDER BY first_name, last_name, age, email, country, postal_code NULLS FIRST, copies.id
    ) AS id,
    first_name, last_name, age, email, country, postal_code, copies.id AS customer_pet_id
FROM ${plans/customer_dimension} customers
JOIN ${plans/pet_dimension} pets ON pets.id = customers.customer_pet_id
JOIN ${plans/row_grain_pets} copies USING (type, name, breed, category)
