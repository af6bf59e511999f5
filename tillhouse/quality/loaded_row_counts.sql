SELECT 'input_csv' AS table_name, count(*) AS row_count FROM input_csv
UNION ALL SELECT * FROM ${plans/warehouse_row_counts}
