WITH daily AS (
    SELECT customer_email AS email, sale_date AS valid_from, customer_first_name AS first_name,
        customer_last_name AS last_name, customer_age AS age, customer_country AS country,
        customer_postal_code AS postal_code
    FROM ${plans/typed_cells}
    WHERE has_customer AND sale_date IS NOT NULL AND contains(customer_email, '@')
    QUALIFY row_number() OVER (
        PARTITION BY email, valid_from
        ORDER BY first_name DESC, last_name DESC, age DESC, country DESC,
            postal_code DESC NULLS LAST
    ) = 1
),
changes AS (
    SELECT * FROM daily
    QUALIFY (first_name, last_name, age, country, postal_code) IS DISTINCT FROM
        lag((first_name, last_name, age, country, postal_code))
            OVER (PARTITION BY email ORDER BY valid_from)
)
SELECT email, valid_from,
    lead(valid_from) OVER (PARTITION BY email ORDER BY valid_from) AS valid_to,
    first_name, last_name, age, country, postal_code
FROM changes
