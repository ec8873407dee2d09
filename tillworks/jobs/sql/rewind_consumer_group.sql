-- Every group's position when the revenue group goes back to the first record from 2025 on.
WITH positions AS (
    SELECT log_partition,
           unnest((SELECT list(name) FROM (SELECT consumer_group AS name FROM group_offsets UNION SELECT 'revenue')))
               AS consumer_group
    FROM (SELECT log_partition FROM sale_log UNION SELECT log_partition FROM group_offsets)
), targets AS (
    SELECT 'revenue' AS consumer_group, log_partition, min(log_offset) AS target
    FROM log_records
    WHERE happened_at >= '2025-01-01'
    GROUP BY log_partition
), moves AS (
    SELECT consumer_group, log_partition,
           coalesce(committed_offset, 0) AS offset_before, least(offset_before, target) AS offset_after
    FROM positions
    LEFT JOIN group_offsets USING (consumer_group, log_partition)
    LEFT JOIN targets USING (consumer_group, log_partition)
)
SELECT consumer_group, log_partition, offset_before, offset_after,
       count(*) FILTER (log_offset >= offset_after) AS pending_records,
       count(amount) FILTER (log_offset >= offset_after AND log_offset < offset_before) AS undone_events,
       coalesce(sum(amount) FILTER (log_offset >= offset_after AND log_offset < offset_before), 0)::DOUBLE
           AS undone_revenue
FROM moves
LEFT JOIN sale_log USING (log_partition)
LEFT JOIN sale_events USING (log_partition, log_offset)
GROUP BY consumer_group, log_partition, offset_before, offset_after
