-- The foreign key values that their table lacks.
WITH used (fk_column, key_value, amount) AS (
    SELECT 'customer_id', customer_id, amount FROM sales
    UNION ALL SELECT 'product_id', product_id, amount FROM sales
), known (fk_column, key_value) AS (
    SELECT 'customer_id', customer_id FROM shop_customers
    UNION SELECT 'product_id', product_id FROM shop_products
), orphans AS (
    SELECT fk_column, key_value, count(*) AS order_rows, sum(amount)::DOUBLE AS revenue
    FROM used
    ANTI JOIN known USING (fk_column, key_value)
    GROUP BY 1, 2
)
SELECT orphans.*, min(known.key_value) AS suggested_id
FROM orphans
LEFT JOIN known ON known.fk_column = orphans.fk_column
               AND upper(trim(known.key_value, ' ')) = upper(trim(orphans.key_value, ' '))
GROUP BY ALL
