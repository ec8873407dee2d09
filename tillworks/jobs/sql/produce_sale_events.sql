-- One enriched event per order row.
SELECT (crc % 4)::INT AS log_partition,
       row_number() OVER (PARTITION BY crc % 4 ORDER BY order_day, order_id, sale.file_row) - 1 AS log_offset,
       msg_key, event_id,
       'sale.recorded' AS event_type,
       if(order_day IS NULL, order_date, order_date || 'T00:00:00') AS event_time,
       order_id, customer_id, mechanism,
       coalesce(total_amount, 0) AS total_amount,
       coalesce(quantity, 0)::DOUBLE AS quantity,
       rating,
       master.state AS state_customer,
       master.city AS city_customer,
       category, brand
FROM keyed_sales AS sale
JOIN key_checksums USING (msg_key)
LEFT JOIN first_customers AS master USING (customer_id)
LEFT JOIN first_products USING (product_id)
