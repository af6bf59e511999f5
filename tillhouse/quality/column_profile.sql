WITH cells AS (
    FROM input_csv UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
)
SELECT column_name, count(cells.column_name) AS total_rows,
    count(cells.column_name) - count(cell) AS null_rows,
    count(*) FILTER (trim(cell, ' ') = '') AS blank_rows,
    count(*) FILTER (trim(cell, ' ') <> '' AND (cell LIKE ' %' OR cell LIKE '% ')) AS padded_rows,
    count(DISTINCT cell) AS distinct_values, max(len(cell))::INT AS max_length
FROM (DESCRIBE input_csv) LEFT JOIN cells USING (column_name)
GROUP BY column_name
