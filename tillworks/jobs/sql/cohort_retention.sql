-- Activity by month of first order and months since.
WITH cohorts AS (
    SELECT customer_id, min(order_month) AS cohort_month, count(*) OVER (PARTITION BY min(order_month)) AS cohort_size
    FROM customer_sales
    GROUP BY 1
)
SELECT cohort_month,
       date_diff('month', cohort_month, order_month)::INT AS months_since,
       cohort_size,
       count(DISTINCT customer_id) AS active_customers,
       100 * active_customers / cohort_size AS retention_pct,
       sum(amount)::DOUBLE AS revenue
FROM customer_sales
JOIN cohorts USING (customer_id)
GROUP BY 1, 2, 3
