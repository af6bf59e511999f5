WITH staged_suppliers AS ${plans/supplier_dimension},
all_suppliers AS (
    SELECT * FROM wh_supplier
    UNION ALL
    SELECT (SELECT coalesce(max(id), 0) FROM wh_supplier) + row_number() OVER (ORDER BY id),
        name, contact, email, phone, address, city, country
    FROM staged_suppliers
    ANTI JOIN wh_supplier USING (name, contact, email, phone, address, city, country)
),
first_suppliers AS (
    SELECT *,
        min(id) OVER (PARTITION BY name, contact, email, phone, address, city, country) AS first_id
    FROM all_suppliers
),
first_ids AS (
    SELECT DISTINCT staged_suppliers.id, first_id
    FROM staged_suppliers
    JOIN first_suppliers USING (name, contact, email, phone, address, city, country)
),
added AS (
    SELECT p.* EXCLUDE (id, supplier_id), first_id
    FROM ${plans/product_dimension} p JOIN first_ids ON first_ids.id = supplier_id
    EXCEPT
    SELECT p.* EXCLUDE (id, supplier_id), first_id
    FROM wh_product p JOIN first_suppliers ON first_suppliers.id = supplier_id
)
SELECT *, false AS is_new FROM wh_product
UNION ALL
SELECT
    (SELECT coalesce(max(id), 0) FROM wh_product) + row_number() OVER (
        ORDER BY name, category, price, available_quantity, weight, color, size, brand, material,
            description, rating, reviews, release_date, expiry_date, first_id
    ),
    *, true
FROM added
