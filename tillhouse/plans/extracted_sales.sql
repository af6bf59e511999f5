SELECT f.id AS sale_id, customer_id, store_id, product_id, sale_date, sale_quantity, total_price,
    c.country AS customer_country, st.city AS store_city, p.name AS product_name,
    p.rating AS product_rating, su.name AS supplier_name
FROM wh_sales_fact f
JOIN wh_customer c ON c.id = f.customer_id
JOIN wh_store st ON st.id = f.store_id
JOIN wh_product p ON p.id = f.product_id
JOIN wh_supplier su ON su.id = p.supplier_id
