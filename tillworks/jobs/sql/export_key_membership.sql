-- Which of the baseline and the stream has each customer.
SELECT export_month,
       plain_id AS customer_id,
       if(count(DISTINCT export_system) = 2, 'both', min(export_system) || '_only') AS presence,
       count(*) FILTER (export_system = 'baseline') AS baseline_rows,
       count(*) FILTER (export_system = 'stream') AS stream_rows,
       bool_and(presence = 'both') OVER (PARTITION BY export_month) AS key_sets_equal
FROM exports
WHERE export_system IN ('baseline', 'stream') AND plain_id IS NOT NULL
GROUP BY 1, 2
