-- The distribution of rows per value of four candidate keys.
WITH sizes (key_name, size) AS (
    SELECT 'customer', count(*) FROM shop_orders GROUP BY customer_id
    UNION ALL SELECT 'customer_month', count(*) FROM shop_orders GROUP BY customer_id, order_date[1:7]
    UNION ALL SELECT 'customer_product', count(*) FROM shop_orders GROUP BY customer_id, product_id
    UNION ALL SELECT 'state_payment', count(*) FROM shop_orders GROUP BY state, payment_mode
)
SELECT key_name,
       count(*) AS distinct_keys,
       min(size) AS min_rows,
       median(size) AS median_rows,
       max(size) AS max_rows,
       100 * max(size) / sum(size) AS largest_share_pct
FROM sizes
GROUP BY 1
