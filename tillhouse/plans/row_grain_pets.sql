SELECT row_number() OVER (ORDER BY type, name, breed, category) AS id, *
FROM (
    SELECT customer_pet_type AS type, customer_pet_name AS name, customer_pet_breed AS breed,
        pet_category AS category
    FROM ${plans/typed_cells}
    WHERE has_pet
)
