-- The rollup of the matched sales.
SELECT customer_id,
       count(*) AS txn_count,
       sum(total_amount) AS revenue_total,
       avg(total_amount) AS revenue_mean,
       sum(quantity)::BIGINT AS quantity_total,
       avg(rating) AS rating_mean
FROM matched_sales
GROUP BY customer_id
