SELECT f.id AS sale_id, sale_date, sale_quantity, total_price,
    customer_id, c.first_name || ' ' || c.last_name AS customer_name,
    c.country AS customer_country, pet.type AS pet_type,
    seller_id, se.first_name || ' ' || se.last_name AS seller_name,
    store_id, st.name AS store_name, st.city AS store_city, st.country AS store_country,
    product_id, p.name AS product_name, p.category AS product_category, p.price AS product_price,
    p.rating AS product_rating,
    supplier_id, su.name AS supplier_name, su.country AS supplier_country
FROM wh_sales_fact f
JOIN wh_customer c ON c.id = f.customer_id
LEFT JOIN wh_customer_pet pet ON pet.id = c.customer_pet_id
JOIN wh_seller se ON se.id = f.seller_id
JOIN wh_store st ON st.id = f.store_id
JOIN wh_product p ON p.id = f.product_id
JOIN wh_supplier su ON su.id = p.supplier_id
