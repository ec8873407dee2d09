-- The best title present for each logical column of each file.
WITH wanted AS (
    SELECT file_name, fields,
           [lower(title) FOR title IN fields] AS titles,
           unnest([['order_id'], ['customer_id'], ['product_id'], ['order_date'], ['quantity'], ['rating'],
                   ['total_amount', 'sales', 'amount'],
                   ['payment_method', 'payment method', 'paymentmode', 'payment_mode']]) AS candidates
    FROM csv_lines
    WHERE is_header
)
SELECT file_name,
       candidates[1] AS logical_column,
       fields[place] AS source_title,
       place - 1 AS column_index,
       logical_column NOT IN ('product_id', 'quantity', 'rating') AS required,
       bool_and(place IS NOT NULL OR NOT required) OVER (PARTITION BY file_name) AS file_usable
FROM (SELECT *, [list_position(titles, title) FOR title IN candidates IF title IN titles][1] AS place FROM wanted)
