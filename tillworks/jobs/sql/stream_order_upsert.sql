-- Each order's newest record.
SELECT order_id, log_partition, log_offset, customer_id, order_status, total_amount,
       count(*) OVER (PARTITION BY order_id) AS deliveries
FROM log_records
WHERE order_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY log_offset DESC, log_partition DESC) = 1
