-- The cube over state, category and mechanism.
WITH labelled AS (
    SELECT coalesce(nullif(state, ''), 'Unknown') AS state,
           coalesce(nullif(category, ''), 'Unknown') AS category,
           mechanism, amount, buyer_id
    FROM sales
    LEFT JOIN first_products USING (product_id)
)
SELECT state, category, mechanism,
       count(*) AS order_count,
       sum(amount)::DOUBLE AS revenue,
       count(DISTINCT buyer_id) AS customer_count
FROM labelled
GROUP BY CUBE (state, category, mechanism)
HAVING order_count > 0
