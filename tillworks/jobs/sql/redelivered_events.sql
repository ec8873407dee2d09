-- The event ids with more than one readable record.
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY log_partition, log_offset) AS delivery
    FROM log_records
    WHERE event_id IS NOT NULL
)
SELECT event_id,
       count(*) AS deliveries,
       arg_min(log_partition, delivery) AS first_partition,
       arg_min(log_offset, delivery) AS first_offset,
       count(DISTINCT payload) AS payload_versions,
       (sum(amount) FILTER (delivery > 1))::DOUBLE AS surplus_revenue
FROM numbered
GROUP BY 1
HAVING deliveries > 1
