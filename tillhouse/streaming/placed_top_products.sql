SELECT
    row_number() OVER (ORDER BY total_units_sold DESC, total_revenue DESC, product_id)::INT
        AS place,
    * EXCLUDE (as_of_date)
FROM ${marts/top_products}
