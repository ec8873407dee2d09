-- Every value of the three source files as text, with NaN as null; `row_no` tells repeated rows apart.
WITH documents (table_name, key_column, file_row, row_no, document) AS (
    SELECT 'shop_customers', 'customer_id', file_row, row_number() OVER (), to_json(entry) FROM shop_customers AS entry
    UNION ALL
    SELECT 'shop_products', 'product_id', file_row, row_number() OVER (), to_json(entry) FROM shop_products AS entry
    UNION ALL
    SELECT 'shop_orders', 'order_id', file_row, row_number() OVER (), to_json(entry) FROM shop_orders AS entry
)
SELECT table_name, file_row, row_no, column_name,
       column_name = key_column AS is_key,
       CASE WHEN (document -> column_name)::VARCHAR <> 'NaN' THEN document ->> column_name END AS cell
FROM (SELECT *, unnest(json_keys(document)) AS column_name FROM documents)
WHERE column_name <> 'file_row'
