-- The events from the time four fifths of the way through the sorted times.
SELECT log_partition, log_offset, event_id, customer_id,
       happened_at AS event_time,
       total_amount, replay_from
FROM (
    SELECT *, (SELECT list(happened_at ORDER BY happened_at)[count(*) * 4 // 5 + 1] FROM timed_events) AS replay_from
    FROM timed_events
)
WHERE happened_at >= replay_from
