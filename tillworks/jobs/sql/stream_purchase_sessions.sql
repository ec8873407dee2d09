-- Sessions, numbered by counting the gaps of more than 30 minutes.
WITH gaps AS (
    SELECT *, happened_at > lag(happened_at) OVER in_time + INTERVAL 30 MINUTES AS after_gap
    FROM timed_events
    WHERE customer_id <> ''
    WINDOW in_time AS (PARTITION BY customer_id ORDER BY happened_at)
), numbered AS (
    SELECT *, count(*) FILTER (after_gap) OVER (PARTITION BY customer_id ORDER BY happened_at) AS session_no FROM gaps
)
SELECT customer_id,
       min(happened_at) AS session_start,
       max(happened_at) AS session_end,
       count(*) AS event_count,
       sum(amount)::DOUBLE AS revenue
FROM numbered
GROUP BY customer_id, session_no
