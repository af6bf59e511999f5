WITH typed_nulls AS (
    UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM ${plans/typed_staging})
    ON * INTO NAME column_name VALUE violations
)
SELECT column_name, total_rows, null_rows AS missing_rows, blank_rows, violations
FROM ${quality/column_profile} JOIN typed_nulls USING (column_name)
WHERE column_name NOT IN ('customer_postal_code', 'seller_postal_code', 'store_state')
