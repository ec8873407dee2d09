-- Each customer's claimed totals beside those of their order rows.
SELECT customer_id,
       total_orders AS claimed_orders,
       total_spent AS claimed_spent,
       count(order_id) AS actual_orders,
       coalesce(sum(amount), 0)::DOUBLE AS actual_spent,
       coalesce(total_orders = actual_orders AND round(total_spent * 100) = round(actual_spent * 100), false)
           AS totals_agree,
       count(*) FILTER (sale.state <> master.state) AS orders_in_other_state
FROM first_customers AS master
LEFT JOIN sales AS sale USING (customer_id)
GROUP BY 1, 2, 3
