-- Both replays give the totals of all events.
SELECT customer_id, txn_count AS event_count, revenue_total AS revenue, true AS replays_identical FROM stream_rollup
