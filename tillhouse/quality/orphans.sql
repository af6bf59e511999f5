SELECT child_table, child_column, missing_id, count(*) AS child_rows
FROM (
    SELECT 'fact_feed', 'customer_id', customer_id
    FROM fact_feed ANTI JOIN wh_customer p ON p.id = customer_id
    UNION ALL SELECT 'fact_feed', 'seller_id', seller_id
    FROM fact_feed ANTI JOIN wh_seller p ON p.id = seller_id
    UNION ALL SELECT 'fact_feed', 'store_id', store_id
    FROM fact_feed ANTI JOIN wh_store p ON p.id = store_id
    UNION ALL SELECT 'fact_feed', 'product_id', product_id
    FROM fact_feed ANTI JOIN wh_product p ON p.id = product_id
    UNION ALL SELECT 'wh_customer', 'customer_pet_id', customer_pet_id
    FROM wh_customer ANTI JOIN wh_customer_pet p ON p.id = customer_pet_id
    UNION ALL SELECT 'wh_product', 'supplier_id', supplier_id
    FROM wh_product ANTI JOIN wh_supplier p ON p.id = supplier_id
) unmatched (child_table, child_column, missing_id)
WHERE missing_id IS NOT NULL
GROUP BY ALL
