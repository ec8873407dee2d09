-- Monthly totals per category and tier.
SELECT event_month,
       coalesce(nullif(category, ''), 'Unknown') AS category,
       if(master.file_row IS NULL, 'Unknown', coalesce(nullif(customer_tier, ''), 'Standard')) AS customer_tier,
       count(*) AS event_count,
       sum(amount)::DOUBLE AS revenue
FROM timed_events
LEFT JOIN first_products USING (product_id)
LEFT JOIN first_customers AS master USING (customer_id)
GROUP BY 1, 2, 3
