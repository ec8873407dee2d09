-- Every record's place in a log of sixteen partitions.
SELECT (crc % 16)::INT AS new_partition,
       row_number() OVER (PARTITION BY crc % 16 ORDER BY log_offset, log_partition) - 1 AS new_offset,
       log_partition AS old_partition,
       log_offset AS old_offset,
       msg_key
FROM sale_log
JOIN key_checksums USING (msg_key)
