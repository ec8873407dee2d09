-- Every record as a typed row.
SELECT log_partition, log_offset, readable, event_id, event_type,
       happened_at AS event_time,
       order_id, customer_id, product_id, quantity, total_amount, rating, mechanism, order_status, state, review_text
FROM log_records
