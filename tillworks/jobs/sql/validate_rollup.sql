-- The batch export against the baseline in each month.
WITH single AS (
    SELECT * FROM exports QUALIFY count(*) OVER (PARTITION BY export_month, export_system, customer_id) = 1
), paired AS (
    SELECT export_month,
           count(*) AS pairs,
           count(*) FILTER ([x IS NULL FOR x IN [a.txn_count, a.revenue_total, a.revenue_mean, a.quantity_total]]
                         <> [x IS NULL FOR x IN [b.txn_count, b.revenue_total, b.revenue_mean, b.quantity_total]])
               AS one_sided_nulls,
           max(abs(a.txn_count - b.txn_count)) AS max_txn_count_diff,
           max(abs(a.revenue_total - b.revenue_total)) AS max_revenue_total_diff,
           max(abs(a.revenue_mean - b.revenue_mean)) AS max_revenue_mean_diff,
           max(abs(a.quantity_total - b.quantity_total)) AS max_quantity_total_diff,
           max(abs(a.rating_mean - b.rating_mean)) AS max_rating_mean_diff,
           max(abs(b.revenue_total)) AS largest_total
    FROM single AS a
    JOIN single AS b USING (export_month, customer_id)
    WHERE a.export_system = 'batch' AND b.export_system = 'baseline'
    GROUP BY 1
), months AS (
    SELECT export_month,
           count(*) FILTER (export_system = 'batch') AS batch_groups,
           count(*) FILTER (export_system = 'baseline') AS baseline_groups
    FROM revenue_exports
    WHERE export_system IN ('batch', 'baseline')
    GROUP BY 1
), report AS (
    SELECT months.*,
           batch_groups + baseline_groups - 2 * coalesce(pairs, 0) AS unpaired_rows,
           coalesce(COLUMNS('^(one_sided|max)_'), 0),
           greatest(largest_total * 1e-12, 1e-6) AS allowed_total_diff
    FROM months
    LEFT JOIN paired USING (export_month)
)
SELECT *,
       if(unpaired_rows + one_sided_nulls + max_txn_count_diff + max_quantity_total_diff = 0
          AND max_revenue_total_diff <= allowed_total_diff
          AND greatest(max_revenue_mean_diff, max_rating_mean_diff) <= 1e-6, 'PASS', 'FAIL') AS result
FROM report
