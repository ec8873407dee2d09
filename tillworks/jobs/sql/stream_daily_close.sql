-- An event is late if its partition has reached a day at least two after its own.
WITH judged AS (
    SELECT event_day, amount,
           max(event_day) OVER (PARTITION BY log_partition ORDER BY log_offset) >= event_day + 2 AS is_late
    FROM timed_events
)
SELECT event_day,
       count(*) FILTER (NOT is_late) AS on_time_count,
       sum(if(is_late, 0, amount))::DOUBLE AS on_time_revenue,
       count(*) FILTER (is_late) AS late_count,
       sum(if(is_late, amount, 0))::DOUBLE AS late_revenue
FROM judged
GROUP BY 1
