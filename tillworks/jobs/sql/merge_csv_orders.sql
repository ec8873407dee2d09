-- Each order's first row, changed by the latest usable line for it.
WITH latest AS (
    SELECT *
    FROM csv_orders
    WHERE well_formed AND order_id <> '' AND total_amount IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY file_name DESC, line_no DESC) = 1
)
SELECT order_id,
       if(file_row IS NULL, latest.customer_id, known.customer_id) AS customer_id,
       coalesce(latest.total_amount, known.total_amount) AS total_amount,
       CASE WHEN file_name IS NULL THEN 'kept' WHEN file_row IS NULL THEN 'inserted' ELSE 'updated' END AS change_type,
       file_name AS change_file
FROM first_sales AS known
FULL JOIN latest USING (order_id)
