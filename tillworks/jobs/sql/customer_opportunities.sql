-- The 25 customers of the campaign list with the most revenue.
SELECT (row_number() OVER (ORDER BY round(revenue, 2) DESC, customer_id))::INT AS revenue_rank,
       * EXCLUDE (overall_avg_order_value)
FROM campaign
QUALIFY revenue_rank <= 25
