-- The profile of the three source files.
WITH layout (table_name, names) AS (
    SELECT 'shop_customers', list(column_name) FROM (DESCRIBE SELECT * EXCLUDE (file_row) FROM shop_customers)
    UNION ALL SELECT 'shop_products', list(column_name) FROM (DESCRIBE SELECT * EXCLUDE (file_row) FROM shop_products)
    UNION ALL SELECT 'shop_orders', list(column_name) FROM (DESCRIBE SELECT * EXCLUDE (file_row) FROM shop_orders)
), counted (table_name, metric, column_name, metric_value) AS (
    SELECT table_name, unnest(['rows', 'columns', 'duplicate_rows']), '',
           unnest([count(cells), len(names), count(cells) - count(DISTINCT cells)])
    FROM layout
    LEFT JOIN source_contents USING (table_name)
    GROUP BY table_name, names
    UNION ALL
    SELECT table_name, 'nulls', column_name, count(row_no) - count(cell)
    FROM (SELECT table_name, unnest(names) AS column_name FROM layout)
    LEFT JOIN source_cells USING (table_name, column_name)
    GROUP BY 1, 3
    UNION ALL
    SELECT table_name, 'repeated_keys', names[1], count(key_value) - count(DISTINCT key_value)
    FROM layout
    LEFT JOIN source_contents USING (table_name)
    GROUP BY 1, 3
    UNION ALL
    SELECT 'shop_orders', 'orphan_rows', 'customer_id', count(*) FROM sales ANTI JOIN shop_customers USING (customer_id)
    UNION ALL
    SELECT 'shop_orders', 'orphan_rows', 'product_id', count(*) FROM sales ANTI JOIN shop_products USING (product_id)
    UNION ALL
    SELECT 'shop_orders', 'unparseable', 'order_date', count(*) - count(order_day) FROM sales
    UNION ALL
    SELECT 'shop_orders', 'volume_ok', '', (count(*) >= 50000)::BIGINT FROM sales
)
SELECT *, NULL::DATE AS metric_date FROM counted
UNION ALL
SELECT 'shop_orders', unnest(['min_date', 'max_date']), 'order_date', NULL, unnest([min(order_day), max(order_day)])
FROM sales
