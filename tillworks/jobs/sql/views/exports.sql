-- The exported rollups with NaN as null and the id without a trailing '.0'.
SELECT * REPLACE (if(isnan(revenue_total), NULL, revenue_total) AS revenue_total,
                  if(isnan(revenue_mean), NULL, revenue_mean) AS revenue_mean,
                  coalesce(if(isnan(rating_mean), NULL, rating_mean), 0) AS rating_mean),
       regexp_replace(customer_id, '\.0$', '') AS plain_id
FROM revenue_exports
