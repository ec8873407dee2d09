-- The first orders of each request's customer, or of the whole shop (scope '').
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY scope ORDER BY order_id, file_row) - 1 AS list_index
    FROM (SELECT *, unnest([buyer_id, '']) AS scope FROM sales)
)
SELECT request_id, list_index, order_id,
       coalesce(ranked.customer_id, '') AS customer_id,
       coalesce(product_id, '') AS product_id,
       coalesce(order_date, '') AS order_date,
       coalesce(quantity, 0) AS quantity,
       coalesce(total_amount, 0) AS total_amount,
       coalesce(rating, 0) AS rating,
       coalesce(payment_mode, '') AS payment_mode
FROM listing_requests AS request
JOIN ranked ON scope = coalesce(request.customer_id, '') AND list_index < coalesce(nullif(row_limit, 0), 100)
