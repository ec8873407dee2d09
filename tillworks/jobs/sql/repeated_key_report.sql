-- The primary keys with more than one row.
WITH referrals (table_name, key_value, uses) AS (
    SELECT 'shop_customers', customer_id, count(*) FROM shop_orders GROUP BY 2
    UNION ALL SELECT 'shop_products', product_id, count(*) FROM shop_orders GROUP BY 2
)
SELECT table_name, key_value,
       count(*) AS row_count,
       count(DISTINCT cells) AS versions,
       min(file_row) AS first_file_row,
       (row_count - 1) * coalesce(max(uses), 0) AS surplus_join_rows
FROM source_contents
LEFT JOIN referrals USING (table_name, key_value)
WHERE key_value IS NOT NULL
GROUP BY 1, 2
HAVING row_count > 1
