-- What lies at or beyond each group's offsets.
WITH offered AS (
    SELECT unnest(['revenue', 'audit', 'alerts']) AS consumer_group,
           log_partition, log_offset, record.readable, event.amount
    FROM log_records AS record
    LEFT JOIN sale_events AS event USING (log_partition, log_offset)
), due AS (
    SELECT *
    FROM offered
    LEFT JOIN group_offsets USING (consumer_group, log_partition)
    WHERE log_offset >= coalesce(committed_offset, 0)
)
SELECT consumer_group,
       count(log_offset) AS records_read,
       count(*) FILTER (NOT readable) AS unreadable,
       count(*) FILTER (readable AND amount IS NULL) AS duplicates_skipped,
       count(amount) AS processed,
       coalesce(sum(amount), 0)::DOUBLE AS revenue_seen,
       0::BIGINT AS final_lag
FROM (SELECT unnest(['revenue', 'audit', 'alerts']) AS consumer_group)
LEFT JOIN due USING (consumer_group)
GROUP BY 1
