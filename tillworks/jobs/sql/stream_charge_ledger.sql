-- Each key's earliest request, with its attempts.
SELECT effective_key,
       request_id AS first_request_id,
       received_at, customer_id,
       cents AS amount_cents,
       count(*) OVER (PARTITION BY effective_key) AS attempts,
       attempts - count(*) OVER (PARTITION BY effective_key, cents) AS conflicting_attempts
FROM keyed_charges
QUALIFY row_number() OVER (PARTITION BY effective_key ORDER BY received_at, request_id) = 1
