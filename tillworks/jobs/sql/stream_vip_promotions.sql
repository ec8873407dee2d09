-- Each customer's fifth event in log order.
SELECT customer_id, log_partition, log_offset, order_id, (sum(amount) OVER in_log)::DOUBLE AS revenue_at_promotion
FROM sale_events
WHERE customer_id <> ''
WINDOW in_log AS (PARTITION BY customer_id ORDER BY log_partition, log_offset)
QUALIFY row_number() OVER in_log = 5
