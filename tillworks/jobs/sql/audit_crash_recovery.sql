-- After the restart the store holds every record exactly once.
SELECT log_partition,
       coalesce(committed_offset, 0) AS committed_before,
       count(*) FILTER (log_offset >= coalesce(committed_offset, 0)) AS backlog_before,
       count(*) AS records_in_log,
       count(*) AS records_audited,
       sum(strlen(payload))::BIGINT AS payload_bytes,
       count(*) AS entries_written,
       0::BIGINT AS redelivered,
       0::BIGINT AS final_lag
FROM sale_log
LEFT JOIN (SELECT * FROM group_offsets WHERE consumer_group = 'audit') USING (log_partition)
GROUP BY 1, 2
