-- The measurements of each text, the bits of the rules that it fails, and the standard policy.
WITH split AS MATERIALIZED (
    SELECT row_number() OVER () AS node, doc_id, coalesce(text, '') AS body,
        regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
        [l FOR l IN string_split(body, chr(10)) IF regexp_matches(l, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), runs AS (
    SELECT *, word || ' ' || lead(word) OVER onward || ' ' || lead(word, 2) OVER onward AS run
    FROM (SELECT node, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split)
    WINDOW onward AS (PARTITION BY node ORDER BY place)
), counted AS (
    SELECT node, place, count(*) OVER (PARTITION BY node, word) AS frequency,
        count(run) OVER (PARTITION BY node, run) > 1 AS starts_repeat
    FROM runs
), repeats AS (
    SELECT node, max(frequency) AS top_word, count(*) FILTER (is_covered) AS covered
    FROM (
        SELECT *, bool_or(starts_repeat) OVER (
            PARTITION BY node ORDER BY place ROWS 2 PRECEDING
        ) AS is_covered
        FROM counted
    )
    GROUP BY node
), measured AS (
    SELECT doc_id, len(words) AS n_words,
        length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
        len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
        len(regexp_extract_all(body, '[A-Z]')) AS n_capitals,
        len(regexp_extract_all(body, '[0-9]')) AS n_digits,
        len(regexp_extract_all(body, '[.?!]')) AS n_stops,
        len(lines) AS n_lines, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
        coalesce(top_word, 0) AS n_top_word, coalesce(covered, 0) AS n_repeat_words
    FROM split LEFT JOIN repeats USING (node)
), judged AS (
    SELECT *, [
        n_words < 50,
        2 * n_repeat_words > n_words,
        10 * n_symbols > n_words,
        word_chars < 2 * n_words,
        word_chars > 15 * n_words,
        5 * n_capitals > 2 * word_chars,
        2 * n_digits > word_chars,
        2 * n_dup_lines > n_lines,
        10 * n_top_word > 3 * n_words,
        10 * n_dup_lines > 3 * n_lines,
        100 * n_stops < n_words,
        n_words < 3 * n_lines,
        n_words > 100000
    ] AS fails
    FROM measured
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    list_bool_or(fails[:2]) AS base_failed, NOT list_bool_or(fails[:9]) AS kept,
    list_sum([failed::bigint << (i - 1) FOR failed, i IN fails])::bigint AS failures,
    2 AS policy_version
FROM judged
