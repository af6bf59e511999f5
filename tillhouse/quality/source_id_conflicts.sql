WITH keyed AS ${plans/keyed_rows},
uses (kind, source_id, member) AS (
    SELECT 'customer', trim(sale_customer_id, ' '), customer_id FROM keyed WHERE has_customer
    UNION ALL SELECT 'seller', trim(sale_seller_id, ' '), seller_id FROM keyed WHERE has_seller
    UNION ALL SELECT 'product', trim(sale_product_id, ' '), product_id FROM keyed WHERE has_product
)
SELECT kind, source_id, count(DISTINCT member) AS members, count(*) AS row_count
FROM uses
WHERE source_id <> ''
GROUP BY ALL
HAVING members > 1
