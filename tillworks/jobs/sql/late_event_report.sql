-- Events by how far they lie behind their partition's latest event time.
WITH delays AS (
    SELECT log_partition,
           date_diff('second', happened_at, max(happened_at) OVER (PARTITION BY log_partition ORDER BY log_offset))
               AS lateness
    FROM timed_events
)
SELECT log_partition,
       CASE WHEN lateness = 0 THEN 'on_time'
            WHEN lateness < 3600 THEN 'under_hour'
            WHEN lateness < 86400 THEN 'under_day'
            WHEN lateness < 604800 THEN 'under_week'
            ELSE 'week_or_more' END AS band,
       count(*) AS event_count,
       max(lateness) AS max_lateness_seconds
FROM delays
GROUP BY 1, 2
