-- Each card sale joined to the like requests of the next 15 minutes.
SELECT log_partition, log_offset, order_id,
       count(DISTINCT request_id) AS matching_requests,
       min(request_id) AS first_request_id
FROM timed_events AS sale
LEFT JOIN charge_requests AS request
       ON request.customer_id = nullif(sale.customer_id, '')
      AND amount_cents = round(total_amount * 100)
      AND received_at BETWEEN happened_at AND happened_at + INTERVAL 15 MINUTES
WHERE payment_method IN ('Debit Card', 'Credit Card')
GROUP BY 1, 2, 3
