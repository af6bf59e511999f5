SELECT DATE '2024-01-01' AS as_of_date, supplier_id, s.name AS supplier_name,
    country AS supplier_country,
    round(round(
        ((sum(price) * 10000000)::HUGEINT // count(*))::DECIMAL(28) * 0.0000001, 6
    ), 2)::DECIMAL(18, 2) AS avg_product_price,
    count(*) AS products_count
FROM wh_product JOIN wh_supplier s ON s.id = supplier_id
GROUP BY ALL
