-- The plain rollup, with the pieces that keep a customer within a 64th of the rows.
SELECT customer_id,
       count(*) AS txn_count,
       sum(total_amount) AS revenue_total,
       avg(total_amount) AS revenue_mean,
       sum(quantity)::BIGINT AS quantity_total,
       avg(rating) AS rating_mean,
       ceil(count(*) / ceil(sum(count(*)) OVER () / 64))::BIGINT AS pieces
FROM sales
GROUP BY customer_id
