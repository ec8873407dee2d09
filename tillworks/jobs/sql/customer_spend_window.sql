-- Spending per customer and day, over 30 days and to date.
SELECT customer_id,
       order_day AS order_date,
       count(*) AS day_orders,
       sum(amount)::DOUBLE AS day_revenue,
       (sum(count(*)) OVER recent)::BIGINT AS orders_30d,
       (sum(sum(amount)) OVER recent)::DOUBLE AS revenue_30d,
       (sum(sum(amount)) OVER (PARTITION BY customer_id ORDER BY order_day))::DOUBLE AS revenue_to_date
FROM customer_sales
GROUP BY customer_id, order_day
WINDOW recent AS (PARTITION BY customer_id ORDER BY order_day RANGE INTERVAL 29 DAYS PRECEDING)
