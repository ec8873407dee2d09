-- Each event once, by its lowest position. Records without an id are never copies of each other.
SELECT *
FROM log_records
WHERE readable
QUALIFY event_id IS NULL OR row_number() OVER (PARTITION BY event_id ORDER BY log_partition, log_offset) = 1
