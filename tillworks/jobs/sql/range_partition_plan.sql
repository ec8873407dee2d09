-- Eight ranges of customer ids.
WITH sizes AS (
    SELECT customer_id,
           count(*) AS size,
           sum(count(*)) OVER (ORDER BY customer_id) - count(*) AS rows_before,
           sum(count(*)) OVER () AS all_rows
    FROM shop_orders
    WHERE customer_id IS NOT NULL
    GROUP BY 1
)
SELECT (8 * rows_before // all_rows)::INT AS range_index,
       min(customer_id) AS first_key,
       max(customer_id) AS last_key,
       count(*) AS key_count,
       sum(size)::BIGINT AS row_count,
       row_count / (max(all_rows) / 8) AS ratio_to_even
FROM sizes
GROUP BY 1
