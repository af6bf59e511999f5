SELECT DISTINCT store_id AS id, store_name AS name, store_location AS location, store_city AS city,
    store_state AS state, store_country AS country, store_phone AS phone, store_email AS email
FROM ${plans/keyed_rows}
WHERE has_store
