SELECT DISTINCT *,
    CASE
        WHEN (
            '' || id || customer_id || seller_id || store_id || product_id || sale_date
            || sale_quantity || total_price
        ) IS NULL THEN 'missing_value'
        WHEN customer_id NOT IN (SELECT id FROM wh_customer) THEN 'unknown_customer'
        WHEN seller_id NOT IN (SELECT id FROM wh_seller) THEN 'unknown_seller'
        WHEN store_id NOT IN (SELECT id FROM wh_store) THEN 'unknown_store'
        WHEN product_id NOT IN (SELECT id FROM wh_product) THEN 'unknown_product'
        ELSE 'accepted'
    END AS status
FROM fact_feed
