-- The rollup of the matched sales against that of the events.
WITH rollups AS (
    SELECT side,
           regexp_replace(customer_id, '\.0$', '') AS plain_id,
           count(*) AS n,
           round(sum(amount), 2)::DOUBLE AS total,
           coalesce(sum(quantity), 0) AS units,
           avg(rating) AS stars
    FROM (
        SELECT 'batch' AS side, customer_id, amount, quantity, rating FROM matched_sales
        UNION ALL SELECT 'stream', customer_id, amount, quantity, rating FROM sale_events
    )
    GROUP BY 1, 2
), compared AS (
    SELECT count(b.n) AS batch_groups,
           count(s.n) AS stream_groups,
           coalesce(sum(b.n), 0)::BIGINT AS batch_records,
           coalesce(sum(s.n), 0)::BIGINT AS stream_records,
           count(*) - count(s.n) AS batch_only,
           count(*) - count(b.n) AS stream_only,
           [if(gap > 1e-6, gap, 0)
            FOR gap IN [max(abs(b.n - s.n)), max(abs(b.total - s.total)), max(abs(b.total / b.n - s.total / s.n)),
                        max(abs(b.units - s.units)), max(abs(b.stars - s.stars))]] AS gaps,
           count(b.n + s.n) FILTER ((b.stars IS NULL) <> (s.stars IS NULL)) AS rating_mismatches
    FROM (SELECT * FROM rollups WHERE side = 'batch') AS b
    FULL JOIN (SELECT * FROM rollups WHERE side = 'stream') AS s ON b.plain_id IS NOT DISTINCT FROM s.plain_id
)
SELECT * EXCLUDE (gaps, rating_mismatches),
       gaps[1]::BIGINT AS max_txn_count_diff,
       gaps[2] AS max_revenue_total_diff,
       gaps[3] AS max_revenue_mean_diff,
       gaps[4] AS max_quantity_total_diff,
       gaps[5] AS max_rating_mean_diff,
       rating_mismatches,
       if(batch_only + stream_only + rating_mismatches + list_sum(gaps) = 0, 'PASS', 'FAIL') AS result
FROM compared
