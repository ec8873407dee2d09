-- Monthly totals per category, with share and growth.
WITH months AS (
    SELECT coalesce(nullif(category, ''), 'Unknown') AS category, order_month,
           count(*) AS order_count,
           coalesce(sum(quantity), 0)::BIGINT AS quantity_total,
           sum(amount)::DOUBLE AS revenue,
           (sum(sum(amount)) OVER (PARTITION BY order_month))::DOUBLE AS month_revenue
    FROM sales
    LEFT JOIN first_products USING (product_id)
    WHERE order_day IS NOT NULL
    GROUP BY 1, 2
)
SELECT this.* EXCLUDE (month_revenue),
       CASE WHEN round(this.month_revenue, 2) > 0 THEN 100 * this.revenue / this.month_revenue END AS share_pct,
       CASE WHEN round(prior.revenue, 2) > 0 THEN 100 * (this.revenue / prior.revenue - 1) END AS growth_pct
FROM months AS this
LEFT JOIN months AS prior ON prior.category = this.category AND prior.order_month + INTERVAL 1 MONTH = this.order_month
