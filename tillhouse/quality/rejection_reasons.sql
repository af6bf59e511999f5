WITH faults AS (
    SELECT row_number() OVER () AS row_no,
        COLUMNS(* EXCLUDE (customer_postal_code, seller_postal_code, store_state)) IS NULL
    FROM ${plans/typed_staging}
),
reasons AS (
    SELECT string_agg(column_name, ',' ORDER BY column_name) AS faulty_columns
    FROM (UNPIVOT faults ON * EXCLUDE (row_no) INTO NAME column_name VALUE is_faulty)
    WHERE is_faulty
    GROUP BY row_no
)
SELECT faulty_columns, count(*) AS row_count FROM reasons GROUP BY ALL
