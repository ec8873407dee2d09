-- What each partition gets wrong.
SELECT log_partition,
       count(*) AS record_count,
       min(log_offset) AS first_offset,
       max(log_offset) AS last_offset,
       last_offset - first_offset + 1 - record_count AS missing_offsets,
       count(*) FILTER (crc % 4 <> log_partition) AS misrouted,
       count(*) FILTER (NOT readable) AS unreadable,
       count(*) FILTER (readable AND event_id IS NULL) AS without_event_id,
       missing_offsets + misrouted + unreadable + without_event_id = 0 AS passed
FROM log_records
JOIN key_checksums USING (msg_key)
GROUP BY 1
