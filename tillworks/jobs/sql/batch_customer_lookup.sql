-- One answer per asked id.
WITH asked AS (
    SELECT request_id,
           (generate_subscripts(customer_ids, 1) - 1)::INT AS list_index,
           unnest(customer_ids) AS customer_id
    FROM lookup_requests
), known AS (
    SELECT customer_id, 'OK' AS found, coalesce(COLUMNS(['customer_name', 'city', 'state', 'customer_tier']), '')
    FROM first_customers
)
SELECT request_id, list_index, customer_id,
       coalesce(found, 'NOT_FOUND') AS status,
       customer_name, city, state, customer_tier,
       bool_and(found IS NOT NULL) OVER (PARTITION BY request_id) AS batch_ok
FROM asked
LEFT JOIN known USING (customer_id)
