-- Each charge request once, with the key that it shares with its retries.
SELECT DISTINCT request_id, received_at, customer_id,
       coalesce(amount_cents, 0) AS cents,
       coalesce(nullif(idempotency_key, ''), coalesce(customer_id, '') || ':' || cents) AS effective_key
FROM charge_requests
