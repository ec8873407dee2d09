-- Every group's position in every partition that either table knows.
WITH positions AS (
    SELECT log_partition, unnest((SELECT list(DISTINCT consumer_group) FROM group_offsets)) AS consumer_group
    FROM (SELECT log_partition FROM sale_log UNION SELECT log_partition FROM group_offsets)
), committed AS (
    SELECT consumer_group, log_partition, coalesce(committed_offset, 0) AS committed_offset
    FROM positions
    LEFT JOIN group_offsets USING (consumer_group, log_partition)
)
SELECT consumer_group, log_partition,
       coalesce(max(log_offset) + 1, 0) AS end_offset,
       committed_offset,
       end_offset - committed_offset AS offset_lag,
       count(*) FILTER (log_offset >= committed_offset) AS pending_records
FROM committed
LEFT JOIN sale_log USING (log_partition)
GROUP BY consumer_group, log_partition, committed_offset
