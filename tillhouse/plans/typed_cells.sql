-- Every staging row typed, beside its raw source ids, with a flag for each complete member.
WITH trimmed AS (
    SELECT id, sale_customer_id, sale_seller_id, sale_product_id,
        trim(COLUMNS(* EXCLUDE (id, sale_customer_id, sale_seller_id, sale_product_id)), ' ')
    FROM input_csv
),
parsed AS (
    SELECT
        * EXCLUDE (
            customer_postal_code, seller_postal_code, store_state,
            customer_age, product_quantity, product_reviews, sale_quantity,
            product_price, product_weight, product_rating, sale_total_price,
            sale_date, product_release_date, product_expiry_date
        ),
        trimmed AS text,
        nullif(COLUMNS('_postal_code$|_state$'), ''),
        if(
            regexp_full_match(
                COLUMNS('_age$|_quantity$|_reviews$'), '[\s\v]*[+-]?(\d+\.?\d*|\.\d+)[\s\v]*'
            ),
            try_cast(regexp_replace(
                COLUMNS('_age$|_quantity$|_reviews$'), '(?s)^[\s\v]*([+-]?)(\d*).*$', '\10\2'
            ) AS INT),
            NULL
        ),
        nullif(regexp_extract(
            COLUMNS('_price$|_weight$|_rating$'),
            '^[\s\v]*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)[\s\v]*$', 1
        ), ''),
        try_strptime(
            regexp_extract(COLUMNS('_date$'), '^\d\d?/\d\d?/([1-9]\d\d\d|0[1-9]\d\d|00[1-9]\d|000[1-9])$'),
            '%m/%d/%Y'
        )::DATE
    FROM trimmed
),
typed AS (
    SELECT * REPLACE (
        try_cast(product_price AS DECIMAL(10, 2)) AS product_price,
        try_cast(product_weight AS DECIMAL(10, 1)) AS product_weight,
        try_cast(product_rating AS DECIMAL(2, 1)) AS product_rating,
        try_cast(sale_total_price AS DECIMAL(12, 2)) AS sale_total_price
    )
    FROM parsed
)
SELECT *,
    (customer_pet_type || customer_pet_name || customer_pet_breed || pet_category) IS NOT NULL
        AS has_pet,
    has_pet AND (
        customer_first_name || customer_last_name || customer_age || customer_email
        || customer_country
    ) IS NOT NULL AS has_customer,
    (seller_first_name || seller_last_name || seller_email || seller_country) IS NOT NULL
        AS has_seller,
    (store_name || store_location || store_city || store_country || store_phone || store_email)
        IS NOT NULL AS has_store,
    (
        supplier_name || supplier_contact || supplier_email || supplier_phone || supplier_address
        || supplier_city || supplier_country
    ) IS NOT NULL AS has_supplier,
    has_supplier AND (
        product_name || product_category || product_price || product_quantity || product_weight
        || product_color || product_size || product_brand || product_material
        || product_description || product_rating || product_reviews || product_release_date
        || product_expiry_date
    ) IS NOT NULL AS has_product,
    has_customer AND has_seller AND has_store AND has_product
        AND ('' || sale_date || sale_quantity || sale_total_price) IS NOT NULL AS is_complete
FROM typed
