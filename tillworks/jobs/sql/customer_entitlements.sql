-- The tier of every distinct id that was asked about.
SELECT customer_id,
       if(file_row IS NULL, 'NOT_FOUND', 'OK') AS status,
       CASE WHEN status = 'OK' THEN coalesce(nullif(customer_tier, ''), 'Standard') END AS tier,
       CASE WHEN status = 'OK' THEN true END AS active
FROM (SELECT DISTINCT unnest(customer_ids) AS customer_id FROM lookup_requests)
LEFT JOIN first_customers USING (customer_id)
WHERE customer_id IS NOT NULL
