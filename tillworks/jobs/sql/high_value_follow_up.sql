-- Each high-value order against all of its customer's later orders.
WITH kept AS (SELECT * FROM first_sales WHERE buyer_id IS NOT NULL AND order_day IS NOT NULL)
SELECT large.order_id, large.customer_id,
       large.order_day AS order_date,
       large.total_amount,
       min(later.order_day) AS next_order_date,
       count(*) FILTER (later.order_day <= large.order_day + 30) AS orders_next_30d,
       coalesce(sum(later.amount) FILTER (later.order_day <= large.order_day + 30), 0)::DOUBLE AS revenue_next_30d
FROM kept AS large
LEFT JOIN kept AS later ON later.customer_id = large.customer_id AND later.order_day > large.order_day
WHERE large.total_amount >= 5000
GROUP BY 1, 2, 3, 4
