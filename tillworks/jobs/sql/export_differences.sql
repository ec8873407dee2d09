-- Each measure in which a customer's only row departs from their only baseline row.
WITH single AS (
    SELECT * FROM exports QUALIFY count(*) OVER (PARTITION BY export_month, export_system, plain_id) = 1
), cells AS (
    SELECT export_month, export_system, plain_id AS customer_id,
           unnest(['txn_count', 'revenue_total', 'revenue_mean', 'quantity_total', 'rating_mean']) AS measure,
           unnest([txn_count, revenue_total, revenue_mean, quantity_total, rating_mean]) AS figure
    FROM single
)
SELECT export_month, other.export_system, customer_id, measure,
       baseline.figure AS baseline_value,
       other.figure AS system_value
FROM cells AS other
JOIN cells AS baseline USING (export_month, customer_id, measure)
WHERE baseline.export_system = 'baseline' AND other.export_system <> 'baseline'
  AND (abs(other.figure - baseline.figure) > 1e-6 OR (other.figure IS NULL) <> (baseline.figure IS NULL))
