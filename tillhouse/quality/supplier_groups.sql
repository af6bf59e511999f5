-- `levenshtein` counts bytes, so each pair is first rewritten with one byte per code point.
WITH RECURSIVE suppliers AS MATERIALIZED ${plans/supplier_dimension},
pairs AS (
    SELECT x.id AS a, y.id AS b, lower(x.name) AS name_a, lower(y.name) AS name_b,
        array_to_string(list_distinct(string_split(name_a || name_b, '')), '') AS alphabet,
        (SELECT string_agg(chr(code::INT), '') FROM range(1, 128) codes (code)) AS bytes
    FROM suppliers x JOIN suppliers y USING (country, city)
    WHERE x.name <> '' AND y.name <> ''
),
links AS MATERIALIZED (
    SELECT a, b FROM pairs
    WHERE levenshtein(translate(name_a, alphabet, bytes), translate(name_b, alphabet, bytes)) <= 2
),
reached (id, other) AS (
    SELECT id, id FROM suppliers
    UNION SELECT id, b FROM reached JOIN links ON a = other
)
SELECT id AS supplier_id, name AS supplier_name, min(other) AS group_id, count(*) AS group_size
FROM suppliers JOIN reached USING (id)
GROUP BY ALL
