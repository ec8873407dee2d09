-- Each event once.
SELECT log_partition, log_offset, event_id, event_time, order_id, customer_id, product_id,
       quantity, total_amount, rating
FROM sale_events
