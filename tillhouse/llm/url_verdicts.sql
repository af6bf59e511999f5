-- Every rule is tried on every page, the longest first.
WITH parsed AS (
    SELECT page_id,
        translate(
            regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
        ) AS host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
), ruled AS (
    SELECT *, CASE
        WHEN '.' || host LIKE '%.example.net' AND path LIKE '/en/%' THEN 'example.net/en/'
        WHEN '.' || host LIKE '%.example.com' AND path LIKE '/de/%' THEN 'example.com/de/'
        WHEN '.' || host LIKE '%.org' AND path LIKE '/fr/%' THEN 'org/fr/'
        WHEN '.' || host LIKE '%.net' AND path LIKE '/%' THEN 'net/'
    END AS rule
    FROM parsed
)
SELECT *, CASE
    WHEN rule IN ('net/', 'example.com/de/') THEN 'block'
    WHEN rule IS NULL AND list_has_any(
        regexp_split_to_array(host, '[.-]'),
        ['adult', 'bets', 'betting', 'casino', 'pills', 'poker', 'porn', 'spam', 'viagra', 'xxx']
    ) THEN 'block'
    ELSE 'allow'
END AS verdict
FROM ruled
