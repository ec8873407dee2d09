-- The three row counts against the default expectations.
WITH counts (table_name, row_count, expected_rows) AS (
    SELECT 'shop_customers', count(*), 40000::BIGINT FROM shop_customers
    UNION ALL SELECT 'shop_products', count(*), 2000 FROM shop_products
    UNION ALL SELECT 'shop_orders', count(*), 250000 FROM shop_orders
)
SELECT *, row_count = expected_rows AS count_matches, if(bool_and(count_matches) OVER (), 'PASS', 'CHECK') AS result
FROM counts
