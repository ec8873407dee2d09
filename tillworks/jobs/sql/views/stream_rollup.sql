-- The per-customer rollup of the events.
SELECT customer_id,
       count(*) AS txn_count,
       sum(amount)::DOUBLE AS revenue_total,
       revenue_total / txn_count AS revenue_mean,
       coalesce(sum(quantity), 0) AS quantity_total,
       avg(rating) AS rating_mean
FROM sale_events
GROUP BY customer_id
