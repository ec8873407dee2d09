-- Control totals: the accepted and the other orders add up to the source, and every rollup to the accepted.
WITH judged AS (
    SELECT s.customer_id, amount, quantity,
           c.customer_id IS NOT NULL AND p.product_id IS NOT NULL
           AND list_bool_and([coalesce(text, '') = coalesce(try_cast(text AS DATE)::VARCHAR, '')
                              FOR text IN [order_date, delivery_date, date_of_birth, registration_date]]) AS accepted
    FROM sales AS s
    LEFT JOIN first_customers AS c ON c.customer_id = s.customer_id
    LEFT JOIN first_products AS p ON p.product_id = s.product_id
), stages AS (
    SELECT unnest(['source', 'working', 'quarantine', 'baseline', 'parallel_2', 'parallel_4', 'parallel_8']) AS stage
)
SELECT stage,
       if(stage IN ('source', 'working', 'quarantine'), count(accepted), count(DISTINCT customer_id)) AS row_count,
       count(accepted) AS order_count,
       count(DISTINCT customer_id) AS customer_count,
       coalesce(sum(amount), 0)::DOUBLE AS revenue,
       coalesce(sum(quantity), 0)::BIGINT AS quantity_total
FROM stages
LEFT JOIN judged ON stage = 'source' OR accepted = (stage != 'quarantine')
GROUP BY stage
