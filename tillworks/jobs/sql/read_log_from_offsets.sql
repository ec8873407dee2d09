-- The records that the backfill group has yet to read.
SELECT sale_log.*
FROM sale_log
LEFT JOIN (SELECT * FROM group_offsets WHERE consumer_group = 'backfill') USING (log_partition)
WHERE log_offset >= coalesce(committed_offset, 0)
