-- What each month of the stored table holds.
SELECT coalesce(strftime(order_day, '%Y-%m'), 'unknown') AS order_month,
       count(*) AS row_count,
       min(order_id) AS first_order_id,
       max(order_id) AS last_order_id,
       sum(amount)::DOUBLE AS revenue,
       coalesce(sum(length(review_text)), 0)::BIGINT AS review_chars
FROM sales
GROUP BY 1
