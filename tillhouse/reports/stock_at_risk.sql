WITH recent AS (
    SELECT product_id AS id, sum(sale_quantity) AS units
    FROM wh_sales_fact
    WHERE sale_date BETWEEN DATE '2023-07-03' AND DATE '2023-09-30'
    GROUP BY 1
)
SELECT id AS product_id, name AS product_name, available_quantity,
    greatest(coalesce(units, 0), 0)::BIGINT AS recent_units,
    greatest(expiry_date - DATE '2023-10-01', 0)::INT AS days_left,
    available_quantity - recent_units * days_left // 90 AS units_at_risk,
    (units_at_risk * price)::DECIMAL(18, 2) AS value_at_risk
FROM wh_product LEFT JOIN recent USING (id)
WHERE units_at_risk > 0
