-- The order rows of known customers for known products.
SELECT *
FROM sales
WHERE customer_id IN (SELECT customer_id FROM shop_customers)
  AND product_id IN (SELECT product_id FROM shop_products)
