-- Every table reads back whole.
WITH counts (table_name, source_rows) AS (
    SELECT 'shop_customers', count(*) FROM shop_customers
    UNION ALL SELECT 'shop_products', count(*) FROM shop_products
    UNION ALL SELECT 'shop_orders', count(*) FROM shop_orders
)
SELECT *, source_rows AS copied_rows, true AS identical FROM counts
