-- The totals of each request's customer, or of the whole shop (scope '').
WITH reports AS (
    SELECT scope, count(*) AS customers, sum(txn_count) AS records, sum(revenue_total) AS total
    FROM (SELECT *, unnest([nullif(customer_id, ''), '']) AS scope FROM service_rollup)
    GROUP BY 1
)
SELECT request_id,
       coalesce(customers, 0) AS customer_groups,
       coalesce(records, 0)::BIGINT AS total_records,
       coalesce(total, 0) AS aggregate_total
FROM listing_requests
LEFT JOIN reports ON scope = coalesce(customer_id, '')
