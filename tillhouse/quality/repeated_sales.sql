SELECT sale_date, customer_email, store_name, product_name, sale_quantity, sale_total_price,
    count(*) AS copies, (sale_total_price * (count(*) - 1))::DECIMAL(18, 2) AS surplus_revenue
FROM ${plans/keyed_rows}
WHERE is_complete
GROUP BY customer_id, seller_id, store_id, product_id,
    sale_date, customer_email, store_name, product_name, sale_quantity, sale_total_price
HAVING count(*) > 1
