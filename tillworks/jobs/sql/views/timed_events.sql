-- The events with a real event time.
SELECT *, happened_at::DATE AS event_day, date_trunc('month', happened_at)::DATE AS event_month
FROM sale_events
WHERE happened_at IS NOT NULL
