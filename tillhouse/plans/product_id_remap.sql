WITH matches AS ${plans/product_id_matches}
SELECT id AS old_id, new_id, if(new_id IS NULL, 'removed', 'kept') AS status, name AS product_name
FROM wh_product LEFT JOIN matches ON matches.old_id = id
UNION ALL
SELECT NULL, id, 'added', name
FROM ${plans/product_dimension}
WHERE id NOT IN (SELECT new_id FROM matches)
