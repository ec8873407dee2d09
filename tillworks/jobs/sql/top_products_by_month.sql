-- Each month's ten best products, with their rank in the month before.
WITH ranked AS (
    SELECT order_month,
           (row_number() OVER (PARTITION BY order_month ORDER BY round(sum(amount), 2) DESC, product_id))::INT
               AS revenue_rank,
           product_id, product_name,
           count(*) AS order_count,
           sum(amount)::DOUBLE AS revenue
    FROM sales
    JOIN first_products USING (product_id)
    WHERE order_day IS NOT NULL
    GROUP BY order_month, product_id, product_name
)
SELECT this.*, prior.revenue_rank AS previous_rank
FROM ranked AS this
LEFT JOIN ranked AS prior
       ON prior.product_id = this.product_id AND prior.order_month + INTERVAL 1 MONTH = this.order_month
WHERE this.revenue_rank <= 10
