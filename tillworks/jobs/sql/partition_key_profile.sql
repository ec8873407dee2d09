-- The distribution of matched sales per value of three columns.
WITH sizes (key_name, key_value, size) AS (
    SELECT 'customer_id', customer_id, count(*) FROM matched_sales GROUP BY 2
    UNION ALL SELECT 'product_id', product_id, count(*) FROM matched_sales GROUP BY 2
    UNION ALL SELECT 'state', state, count(*) FROM matched_sales GROUP BY 2
)
SELECT key_name,
       count(*) AS distinct_keys,
       min(size) AS min_rows,
       median(size) AS median_rows,
       max(size) AS max_rows,
       avg(size) AS mean_rows,
       max(size) / min(size) AS skew_ratio,
       first(key_value ORDER BY size DESC, key_value NULLS LAST) AS largest_key
FROM sizes
GROUP BY 1
