-- Every order row with NaN as null, its real day and month, and its exact amount, 0 if missing.
SELECT * REPLACE (if(isnan(total_amount), NULL, total_amount) AS total_amount,
                  if(isnan(rating), NULL, rating) AS rating),
       CASE WHEN regexp_full_match(order_date, '\d{4}-\d\d-\d\d') AND order_date NOT LIKE '0000%'
            THEN try_cast(order_date AS DATE) END AS order_day,
       date_trunc('month', order_day)::DATE AS order_month,
       coalesce(if(isnan(total_amount), NULL, total_amount), 0)::DECIMAL(18, 6) AS amount,
       nullif(customer_id, '') AS buyer_id,
       coalesce(nullif(payment_mode, ''), 'Unknown') AS mechanism
FROM shop_orders
