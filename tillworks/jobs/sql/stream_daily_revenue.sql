-- Totals per day of event time.
SELECT event_day,
       count(*) AS event_count,
       sum(amount)::DOUBLE AS revenue,
       coalesce(sum(quantity), 0) AS quantity_total,
       count(*) FILTER (total_amount >= 5000) AS high_value_count
FROM timed_events
GROUP BY 1
