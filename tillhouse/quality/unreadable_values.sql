WITH unreadable AS (
    SELECT
        if(customer_age IS NULL, text.customer_age, NULL) AS customer_age,
        if(product_quantity IS NULL, text.product_quantity, NULL) AS product_quantity,
        if(product_reviews IS NULL, text.product_reviews, NULL) AS product_reviews,
        if(sale_quantity IS NULL, text.sale_quantity, NULL) AS sale_quantity,
        if(product_price IS NULL, text.product_price, NULL) AS product_price,
        if(product_weight IS NULL, text.product_weight, NULL) AS product_weight,
        if(product_rating IS NULL, text.product_rating, NULL) AS product_rating,
        if(sale_total_price IS NULL, text.sale_total_price, NULL) AS sale_total_price,
        if(sale_date IS NULL, text.sale_date, NULL) AS sale_date,
        if(product_release_date IS NULL, text.product_release_date, NULL) AS product_release_date,
        if(product_expiry_date IS NULL, text.product_expiry_date, NULL) AS product_expiry_date
    FROM ${plans/typed_cells}
)
SELECT column_name, bad_value, count(*) AS row_count
FROM (UNPIVOT unreadable ON * INTO NAME column_name VALUE bad_value)
WHERE bad_value <> ''
GROUP BY ALL
