-- Every two documents that share a shingle are compared on their whole sets.
WITH RECURSIVE worded AS MATERIALIZED (
    SELECT row_number() OVER () AS node, doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
), sets AS (
    SELECT node, doc_id, list_distinct([
        concat_ws(' ', words[i], words[i + 1], words[i + 2], words[i + 3], words[i + 4])
        FOR i IN generate_series(1, greatest(len(words) - 4, least(len(words), 1)))
    ]) AS shingles
    FROM worded
), postings AS (
    SELECT node, len(shingles) AS size, unnest(shingles) AS shingle FROM sets
), links AS MATERIALIZED (
    SELECT a.node AS here, b.node AS there
    FROM postings a JOIN postings b USING (shingle)
    GROUP BY a.node, b.node, a.size, b.size
    HAVING 100 * count(*) >= 75 * (a.size + b.size - count(*))
), reached(node, here) AS (
    SELECT node, node FROM worded
    UNION
    SELECT node, there FROM reached JOIN links USING (here)
), components AS (
    SELECT reached.node, min(doc_id) AS component_id
    FROM reached JOIN worded ON worded.node = here
    GROUP BY ALL
)
SELECT doc_id, len(shingles) AS n_shingles, component_id,
    doc_id IS NOT DISTINCT FROM component_id AS kept
FROM sets JOIN components USING (node)
