SELECT 'supplier' AS table_name, count(*) AS row_count FROM wh_supplier
UNION ALL SELECT 'customer_pet', count(*) FROM wh_customer_pet
UNION ALL SELECT 'seller', count(*) FROM wh_seller
UNION ALL SELECT 'store', count(*) FROM wh_store
UNION ALL SELECT 'customer', count(*) FROM wh_customer
UNION ALL SELECT 'product', count(*) FROM wh_product
UNION ALL SELECT 'sales_fact', count(*) FROM wh_sales_fact
