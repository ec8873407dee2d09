-- The events that reach the threshold.
SELECT log_partition, log_offset, event_id, order_id, customer_id, total_amount, event_time
FROM sale_events
WHERE total_amount >= 5000
