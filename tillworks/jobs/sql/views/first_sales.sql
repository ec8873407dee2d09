-- Each order's first row.
SELECT * FROM sales QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY file_row) = 1
