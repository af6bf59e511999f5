-- The data records of every extract, with their raw fields and what is wrong with them, if anything.
WITH lines AS (
    SELECT *,
        coalesce(sum(len(line_text) - len(replace(line_text, '"', ''))) OVER (
            PARTITION BY file_name ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ), 0) % 2 = 0 AS starts_record
    FROM extract_lines
),
numbered AS (
    SELECT *, sum(starts_record::INT) OVER (PARTITION BY file_name ORDER BY line_no) AS record_no
    FROM lines
),
records AS (
    SELECT file_name, min(line_no) AS line_no,
        string_agg(line_text, chr(10) ORDER BY line_no) AS record_text
    FROM numbered WHERE record_no > 1 GROUP BY file_name, record_no
)
SELECT *,
    regexp_extract_all(record_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1) AS fields,
    CASE
        WHEN NOT regexp_full_match(record_text || ',', '(("([^"]|"")*"|[^",]*),)*') THEN 'quoting'
        WHEN len(fields) <> 50 THEN 'field_count'
    END AS problem
FROM records
