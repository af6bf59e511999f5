WITH incoming AS (
    SELECT id, count(*) AS feed_rows, count(DISTINCT message_id) AS messages,
        (SELECT count(*) FROM wh_sales_fact f WHERE f.id = feed.id) AS stored_rows
    FROM fact_feed feed
    GROUP BY id
)
SELECT id,
    CASE WHEN id IS NULL THEN 'null' WHEN stored_rows > 0 THEN 'already_stored' ELSE 'repeated' END
        AS problem,
    feed_rows, messages, stored_rows
FROM incoming
WHERE id IS NULL OR feed_rows + stored_rows > 1
