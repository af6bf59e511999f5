WITH staged_pets AS ${plans/pet_dimension},
all_pets AS (
    SELECT * FROM wh_customer_pet
    UNION ALL
    SELECT (SELECT coalesce(max(id), 0) FROM wh_customer_pet) + row_number() OVER (ORDER BY id),
        type, name, breed, category
    FROM staged_pets ANTI JOIN wh_customer_pet USING (type, name, breed, category)
),
first_pets AS (
    SELECT *, min(id) OVER (PARTITION BY type, name, breed, category) AS first_id FROM all_pets
),
added AS (
    SELECT first_name, last_name, age, email, country, postal_code, first_id
    FROM ${plans/customer_dimension} c
    JOIN staged_pets ON staged_pets.id = c.customer_pet_id
    JOIN first_pets USING (type, name, breed, category)
    EXCEPT
    SELECT first_name, last_name, age, email, country, postal_code, first_id
    FROM wh_customer JOIN first_pets ON first_pets.id = customer_pet_id
)
SELECT *, false AS is_new FROM wh_customer
UNION ALL
SELECT
    (SELECT coalesce(max(id), 0) FROM wh_customer) + row_number() OVER (
        ORDER BY first_name, last_name, age, email, country, postal_code NULLS FIRST, first_id
    ),
    *, true
FROM added
