-- The joins carried out and counted.
WITH counts AS (
    SELECT (SELECT count(*) FROM shop_orders) AS rows_before_join,
           (SELECT count(*) FROM shop_orders JOIN shop_customers USING (customer_id)) AS rows_after_customer_join,
           (SELECT count(*) FROM shop_orders JOIN shop_customers USING (customer_id)
                                             JOIN shop_products USING (product_id)) AS rows_after_product_join,
           (SELECT count(*) FROM shop_orders ANTI JOIN shop_customers USING (customer_id)) AS customer_orphans,
           (SELECT count(*) FROM shop_orders ANTI JOIN shop_products USING (product_id)) AS product_orphans,
           (SELECT count(*) FROM first_customers WHERE source_rows > 1) AS repeated_customer_ids,
           (SELECT count(product_id) FROM (SELECT product_id FROM shop_products GROUP BY 1 HAVING count(*) > 1))
               AS repeated_product_ids
)
SELECT rows_before_join, rows_after_customer_join, rows_after_product_join,
       rows_after_product_join - rows_before_join AS row_difference,
       customer_orphans, product_orphans, repeated_customer_ids, repeated_product_ids,
       if(customer_orphans + product_orphans + repeated_customer_ids + repeated_product_ids = 0, 'PASS', 'FAIL')
           AS result
FROM counts
