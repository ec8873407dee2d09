-- The headline figures.
WITH strongest AS (
    SELECT mechanism, sum(amount) AS total FROM sales GROUP BY 1 ORDER BY round(total, 2) DESC, mechanism LIMIT 1
)
SELECT coalesce(sum(amount), 0)::DOUBLE AS revenue,
       count(*) AS order_count,
       coalesce(avg(amount), 0) AS avg_order_value,
       count(DISTINCT coalesce(buyer_id, 'Unknown')) AS customer_count,
       (SELECT mechanism FROM strongest) AS top_mechanism,
       coalesce((SELECT total FROM strongest), 0)::DOUBLE AS top_mechanism_revenue
FROM sales
