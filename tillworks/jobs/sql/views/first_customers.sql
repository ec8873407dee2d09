-- Each customer's first row.
SELECT * REPLACE (if(isnan(total_spent), NULL, total_spent) AS total_spent),
       count(*) OVER (PARTITION BY customer_id) AS source_rows
FROM shop_customers
WHERE customer_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY file_row) = 1
