-- Totals per month, with growth and the running total.
WITH months AS (
    SELECT order_month,
           count(*) AS order_count,
           count(DISTINCT buyer_id) AS customer_count,
           sum(amount)::DOUBLE AS revenue,
           revenue / order_count AS avg_order_value
    FROM sales
    WHERE order_day IS NOT NULL
    GROUP BY 1
)
SELECT this.*,
       CASE WHEN round(prior.revenue, 2) > 0 THEN 100 * (this.revenue / prior.revenue - 1) END AS growth_pct,
       sum(this.revenue) OVER (ORDER BY this.order_month) AS revenue_to_date
FROM months AS this
LEFT JOIN months AS prior ON prior.order_month + INTERVAL 1 MONTH = this.order_month
