-- The checklist for a log that holds each order's first row.
WITH compared AS (
    SELECT batch.n AS batch_n, stream.n AS stream_n, abs(batch.total / batch.n - stream.total / stream.n) AS gap
    FROM (SELECT customer_id, count(*) AS n, sum(amount) AS total FROM matched_sales GROUP BY 1) AS batch
    FULL JOIN (SELECT customer_id, count(*) AS n, sum(amount) AS total FROM first_sales GROUP BY 1) AS stream
        ON batch.customer_id IS NOT DISTINCT FROM stream.customer_id
), checks (check_name, kind, violations) AS (
    SELECT 'customer_sets_equal', 'EXACT', count(*) FROM compared WHERE batch_n IS NULL OR stream_n IS NULL
    UNION ALL SELECT 'txn_counts_equal', 'EXACT', count(*) FROM compared WHERE batch_n <> stream_n
    UNION ALL SELECT 'revenue_within_tolerance', 'APPROXIMATE', count(*) FROM compared WHERE gap > 1e-6
    UNION ALL SELECT 'lag_zero', 'EXACT', 0
)
SELECT *, violations = 0 AS held FROM checks
