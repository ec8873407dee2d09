-- The size of partitions 0 to 3 and of any other.
WITH sizes AS (
    SELECT log_partition, count(log_offset) AS record_count, coalesce(sum(strlen(payload)), 0)::BIGINT AS payload_bytes
    FROM sale_log
    FULL JOIN (SELECT unnest([0, 1, 2, 3]) AS log_partition) USING (log_partition)
    GROUP BY 1
)
SELECT *,
       coalesce(100 * record_count / nullif(sum(record_count) OVER (), 0), 0) AS share_pct,
       coalesce(100 * record_count / nullif(avg(record_count) OVER (), 0) - 100, 0) AS deviation_pct,
       coalesce(max(record_count) OVER () / min(nullif(record_count, 0)) OVER (), 0) AS skew_ratio
FROM sizes
