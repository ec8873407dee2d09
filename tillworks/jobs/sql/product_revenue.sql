-- The rollup of every product of the catalogue.
SELECT product_id, category, brand,
       count(DISTINCT buyer_id) AS buyer_count,
       count(order_id) AS txn_count,
       sum(total_amount) AS revenue_total,
       avg(total_amount) AS revenue_mean,
       sum(quantity)::BIGINT AS quantity_total,
       avg(rating) AS rating_mean
FROM first_products
LEFT JOIN sales USING (product_id)
GROUP BY 1, 2, 3
