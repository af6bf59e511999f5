SELECT DISTINCT supplier_id AS id, supplier_name AS name, supplier_contact AS contact,
    supplier_email AS email, supplier_phone AS phone, supplier_address AS address,
    supplier_city AS city, supplier_country AS country
FROM ${plans/keyed_rows}
WHERE has_supplier
