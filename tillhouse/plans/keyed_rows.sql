-- Every typed staging row with the id that a full refresh gives each of its complete members.
SELECT *,
    dense_rank() OVER (
        PARTITION BY has_pet
        ORDER BY customer_pet_type, customer_pet_name, customer_pet_breed, pet_category
    ) AS customer_pet_id,
    dense_rank() OVER (
        PARTITION BY has_customer
        ORDER BY customer_first_name, customer_last_name, customer_age, customer_email,
            customer_country, customer_postal_code NULLS FIRST,
            customer_pet_type, customer_pet_name, customer_pet_breed, pet_category
    ) AS customer_id,
    dense_rank() OVER (
        PARTITION BY has_seller
        ORDER BY seller_first_name, seller_last_name, seller_email, seller_country,
            seller_postal_code NULLS FIRST
    ) AS seller_id,
    dense_rank() OVER (
        PARTITION BY has_store
        ORDER BY store_name, store_location, store_city, store_state NULLS FIRST, store_country,
            store_phone, store_email
    ) AS store_id,
    dense_rank() OVER (
        PARTITION BY has_supplier
        ORDER BY supplier_name, supplier_contact, supplier_email, supplier_phone, supplier_address,
            supplier_city, supplier_country
    ) AS supplier_id,
    dense_rank() OVER (
        PARTITION BY has_product
        ORDER BY product_name, product_category, product_price, product_quantity, product_weight,
            product_color, product_size, product_brand, product_material, product_description,
            product_rating, product_reviews, product_release_date, product_expiry_date,
            supplier_name, supplier_contact, supplier_email, supplier_phone, supplier_address,
            supplier_city, supplier_country
    ) AS product_id
FROM ${plans/typed_cells}
