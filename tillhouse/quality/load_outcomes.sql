WITH judged AS (
    SELECT sale_total_price,
        CASE
            WHEN NOT has_pet THEN 'pet'
            WHEN NOT has_customer THEN 'customer'
            WHEN NOT has_seller THEN 'seller'
            WHEN NOT has_supplier THEN 'supplier'
            WHEN NOT has_product THEN 'product'
            WHEN NOT has_store THEN 'store'
            WHEN NOT is_complete THEN 'sale'
            ELSE 'loaded'
        END AS outcome
    FROM ${plans/typed_cells}
)
SELECT outcome, count(judged.outcome) AS row_count,
    coalesce(sum(sale_total_price), 0)::DECIMAL(18, 2) AS total_revenue
FROM unnest(['pet', 'customer', 'seller', 'supplier', 'product', 'store', 'sale', 'loaded'])
    outcomes (outcome)
LEFT JOIN judged USING (outcome)
GROUP BY outcome
