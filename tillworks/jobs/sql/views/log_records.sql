-- Every log record with its payload's fields, which are null unless it is a whole JSON object.
WITH parsed AS (
    SELECT *, CASE WHEN json_valid(payload) AND regexp_matches(payload, '^\s*\{') THEN payload::JSON END AS body
    FROM sale_log
)
SELECT * EXCLUDE (body),
       body IS NOT NULL AS readable,
       nullif(body ->> 'event_id', 'NaN') AS event_id,
       nullif(body ->> 'event_type', 'NaN') AS event_type,
       nullif(body ->> 'event_time', 'NaN') AS event_time,
       nullif(body ->> 'order_id', 'NaN') AS order_id,
       nullif(body ->> 'customer_id', 'NaN') AS customer_id,
       nullif(body ->> 'product_id', 'NaN') AS product_id,
       nullif(try_cast((body -> 'quantity')::VARCHAR AS DOUBLE), 'NaN') AS quantity,
       nullif(try_cast((body -> 'total_amount')::VARCHAR AS DOUBLE), 'NaN') AS total_amount,
       nullif(try_cast((body -> 'rating')::VARCHAR AS DOUBLE), 'NaN') AS rating,
       nullif(body ->> 'payment_method', 'NaN') AS payment_method,
       CASE WHEN readable THEN coalesce(nullif(payment_method, ''), nullif(body ->> 'mechanism', ''), 'Unknown') END
           AS mechanism,
       nullif(body ->> 'order_status', 'NaN') AS order_status,
       nullif(body ->> 'state', 'NaN') AS state,
       nullif(body ->> 'review_text', 'NaN') AS review_text,
       coalesce(total_amount, 0)::DECIMAL(18, 6) AS amount,
       CASE WHEN regexp_full_match(event_time, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
            THEN try_cast(event_time AS TIMESTAMP) END AS happened_at
FROM parsed
