-- Every window of every item is tried at every word that it starts with.
WITH worded AS MATERIALIZED (
    SELECT row_number() OVER () AS node, * EXCLUDE (text), regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM (
        SELECT false AS is_item, doc_id, NULL AS item_id, text FROM documents
        UNION ALL
        SELECT true, NULL, item_id::varchar, text FROM benchmark
    )
), runs AS MATERIALIZED (
    SELECT *, list(word) OVER (
        PARTITION BY node ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING
    ) AS run
    FROM (
        SELECT node, is_item, item_id, len(words) AS size, unnest(words) AS word,
            generate_subscripts(words, 1) AS place
        FROM worded
    )
), hits AS (
    SELECT doc.node, item.item_id, unnest(range(doc.place, doc.place + len(item.run))) AS place
    FROM runs doc JOIN runs item ON doc.word = item.word AND doc.run[:len(item.run)] = item.run
    WHERE NOT doc.is_item AND item.is_item AND item.place <= greatest(item.size - 9, 1)
), found AS (
    SELECT node, count(DISTINCT place) AS n_hit, count(DISTINCT item_id) AS n_items,
        string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS items
    FROM hits
    GROUP BY node
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
    sha256(coalesce(items, '')) AS items_sha256, found.node IS NOT NULL AS contaminated
FROM worded LEFT JOIN found USING (node)
WHERE NOT is_item
