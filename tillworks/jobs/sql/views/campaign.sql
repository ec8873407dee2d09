-- Every customer's totals and suggested action.
SELECT coalesce(buyer_id, 'Unknown') AS customer_id,
       count(*) AS order_count,
       sum(amount)::DOUBLE AS revenue,
       revenue / order_count AS avg_order_value,
       (SELECT sum(amount)::DOUBLE / count(*) FROM sales) AS overall_avg_order_value,
       CASE WHEN order_count >= 5 THEN 'VIP loyalty + personalized repeat-purchase offer'
            WHEN avg_order_value >= (SELECT sum(amount)::DOUBLE / count(*) FROM sales)
                THEN 'Cross-sell complementary products'
            ELSE 'Retention offer to encourage another purchase' END AS suggested_action
FROM sales
GROUP BY 1
