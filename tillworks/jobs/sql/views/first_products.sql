-- Each product's first row.
SELECT *
FROM shop_products
WHERE product_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY file_row) = 1
