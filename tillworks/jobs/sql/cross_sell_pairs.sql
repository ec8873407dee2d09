-- Each product's five partners with the most shared buyers, by brute force.
WITH bought AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS buyers
    FROM (SELECT DISTINCT buyer_id, product_id FROM sales SEMI JOIN shop_products USING (product_id))
    WHERE buyer_id IS NOT NULL
)
SELECT one.product_id,
       (row_number() OVER (PARTITION BY one.product_id ORDER BY count(*) DESC, other.product_id))::INT AS partner_rank,
       other.product_id AS partner_id,
       count(*) AS shared_buyers,
       count(*) / one.buyers AS confidence,
       confidence / (other.buyers / (SELECT count(DISTINCT buyer_id) FROM bought)) AS lift
FROM bought AS one
JOIN bought AS other ON other.buyer_id = one.buyer_id AND other.product_id <> one.product_id
GROUP BY one.product_id, one.buyers, other.product_id, other.buyers
HAVING count(*) >= 2
QUALIFY partner_rank <= 5
