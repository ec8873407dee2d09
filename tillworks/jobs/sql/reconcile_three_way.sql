-- The three systems compared pair by pair in each month.
WITH pairs AS (
    SELECT export_month,
           unnest(['baseline', 'baseline', 'stream']) AS left_system,
           unnest(['stream', 'service', 'service']) AS right_system
    FROM (SELECT DISTINCT export_month FROM revenue_exports)
), zeroed AS (
    SELECT export_month, export_system, left_system, right_system, plain_id,
           coalesce(COLUMNS('_(count|total|mean)$'), 0),
           count(*) OVER (PARTITION BY export_month, export_system, left_system, right_system, plain_id) AS copies
    FROM pairs
    JOIN exports USING (export_month)
), matched AS (
    SELECT export_month, left_system, right_system,
           count(*) AS ids,
           max(abs(l.txn_count - r.txn_count)) AS max_txn_count_diff,
           max(abs(l.revenue_total - r.revenue_total)) AS max_revenue_total_diff,
           max(abs(l.revenue_mean - r.revenue_mean)) AS max_revenue_mean_diff,
           max(abs(l.quantity_total - r.quantity_total)) AS max_quantity_total_diff,
           max(abs(l.rating_mean - r.rating_mean)) AS max_rating_mean_diff
    FROM zeroed AS l
    JOIN zeroed AS r USING (export_month, left_system, right_system, plain_id, copies)
    WHERE copies = 1 AND l.export_system = left_system AND r.export_system = right_system
    GROUP BY ALL
), sides AS (
    SELECT export_month, left_system, right_system,
           count(*) FILTER (export_system = left_system) AS left_groups,
           count(*) FILTER (export_system = right_system) AS right_groups,
           sum(if(export_system = left_system, txn_count, 0))::BIGINT AS left_records,
           sum(if(export_system = right_system, txn_count, 0))::BIGINT AS right_records,
           sum(if(export_system = left_system, revenue_total, 0)) AS left_revenue,
           sum(if(export_system = right_system, revenue_total, 0)) AS right_revenue
    FROM zeroed
    GROUP BY ALL
), report AS (
    SELECT sides.*,
           left_groups + right_groups - 2 * coalesce(ids, 0) AS unmatched_rows,
           coalesce(COLUMNS('^max_'), 0)
    FROM sides
    LEFT JOIN matched USING (export_month, left_system, right_system)
)
SELECT *,
       unmatched_rows + max_txn_count_diff + max_quantity_total_diff = 0
           AND greatest(max_revenue_total_diff, max_revenue_mean_diff, max_rating_mean_diff) <= 1e-6 AS pair_ok,
       if(bool_and(pair_ok) OVER (PARTITION BY export_month), 'PASS', 'FAIL') AS result
FROM report
