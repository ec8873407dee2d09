-- Each event counted in its seven windows.
SELECT window_start, mechanism, count(*) AS event_count, sum(amount)::DOUBLE AS revenue
FROM (SELECT *, event_day - unnest(range(7))::INT AS window_start FROM timed_events)
GROUP BY 1, 2
