WITH RECURSIVE customers AS MATERIALIZED ${plans/customer_dimension},
links AS (
    SELECT x.id AS a, y.id AS b
    FROM customers x JOIN customers y ON lower(x.email) = lower(y.email)
    WHERE contains(x.email, '@') AND lower(x.email) <> 'none@unknown.example'
    UNION
    SELECT x.id, y.id
    FROM customers x JOIN customers y USING (first_name, last_name, country, postal_code)
),
reached (id, other) AS (
    SELECT id, id FROM customers
    UNION SELECT id, b FROM reached JOIN links ON a = other
)
SELECT id AS customer_id, email, min(other) AS cluster_id, count(*) AS cluster_size
FROM customers JOIN reached USING (id)
GROUP BY ALL
