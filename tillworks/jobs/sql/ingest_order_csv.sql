-- Every data line with its status and, if that is 'ok', its typed values.
WITH judged AS (
    SELECT *,
           try_cast(regexp_extract(date_text, '^\d{4}-\d\d-\d\d$') AS DATE) AS order_date,
           coalesce(nullif(mechanisms[1], ''), 'Unknown') AS payment_method,
           CASE WHEN NOT list_has_all(titles, ['order_id', 'customer_id', 'order_date'])
                     OR len(amounts) = 0 OR len(mechanisms) = 0 THEN 'missing_column'
                WHEN NOT well_formed THEN 'bad_field_count'
                WHEN order_id = '' THEN 'no_order_id'
                WHEN order_date IS NULL THEN 'bad_date'
                WHEN total_amount IS NULL THEN 'bad_amount'
                ELSE 'ok' END AS status
    FROM csv_orders
)
SELECT file_name, line_no, line.status,
       ok.order_id, ok.customer_id, ok.order_date, ok.total_amount, ok.payment_method, ok.quantity, ok.rating
FROM judged AS line
LEFT JOIN (SELECT * FROM judged WHERE status = 'ok') AS ok USING (file_name, line_no)
