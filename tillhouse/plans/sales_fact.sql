SELECT
    row_number() OVER (
        ORDER BY sale_date, customer_id, seller_id, store_id, product_id, sale_quantity,
            sale_total_price
    ) AS id,
    customer_id, seller_id, store_id, product_id, sale_date, sale_quantity,
    sale_total_price AS total_price
FROM ${plans/keyed_rows}
WHERE is_complete
