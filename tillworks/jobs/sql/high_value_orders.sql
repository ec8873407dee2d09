-- The orders whose first row reaches the alert threshold.
SELECT event_id, order_id, customer_id, order_date, total_amount
FROM keyed_sales
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY file_row) = 1 AND total_amount >= 5000
