-- Each order's first row against its first record.
WITH logged AS (
    SELECT *
    FROM log_records
    WHERE order_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY log_partition, log_offset) = 1
)
SELECT order_id,
       CASE WHEN log_offset IS NULL THEN 'missing_in_log'
            WHEN file_row IS NULL THEN 'missing_in_file'
            WHEN abs(filed.total_amount - logged.total_amount) > 1e-6
                 OR (filed.total_amount IS NULL) <> (logged.total_amount IS NULL) THEN 'amount_differs' END AS kind,
       filed.total_amount AS file_amount,
       logged.total_amount AS log_amount
FROM first_sales AS filed
FULL JOIN logged USING (order_id)
WHERE kind IS NOT NULL
