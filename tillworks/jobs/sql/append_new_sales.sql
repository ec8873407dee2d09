-- The orders that no readable record names, placed after the end of their partitions.
WITH missing AS (
    SELECT *, (crc % 4)::INT AS log_partition
    FROM keyed_sales
    JOIN key_checksums USING (msg_key)
    ANTI JOIN log_records USING (order_id)
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY file_row) = 1
)
SELECT log_partition,
       coalesce(last_offset, -1) + row_number() OVER (PARTITION BY log_partition ORDER BY order_day, order_id)
           AS log_offset,
       msg_key, event_id, order_id,
       coalesce(total_amount, 0) AS total_amount
FROM missing
LEFT JOIN (SELECT log_partition, max(log_offset) AS last_offset FROM sale_log GROUP BY 1) USING (log_partition)
