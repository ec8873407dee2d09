-- Totals for every calendar day, and for the undated rows.
WITH calendar AS (
    SELECT unnest(generate_series(min(order_day), max(order_day), INTERVAL 1 DAY))::DATE AS order_day FROM sales
)
SELECT order_day AS order_date,
       count(order_id) AS order_count,
       count(DISTINCT buyer_id) AS customer_count,
       coalesce(sum(amount), 0)::DOUBLE AS revenue,
       coalesce(sum(quantity), 0)::BIGINT AS quantity_total
FROM calendar
FULL JOIN sales USING (order_day)
GROUP BY 1
