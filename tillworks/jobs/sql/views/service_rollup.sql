-- The rollup of all order rows, with zeros for nulls.
SELECT customer_id,
       count(*) AS txn_count,
       sum(amount)::DOUBLE AS revenue_total,
       coalesce(avg(total_amount), 0) AS revenue_mean,
       coalesce(sum(quantity), 0)::BIGINT AS quantity_total,
       coalesce(avg(rating), 0) AS rating_mean
FROM sales
GROUP BY customer_id
