-- Every non-empty data line with the text and the numbers under its file's titles.
WITH titled AS (
    SELECT line.*, [lower(title) FOR title IN header.fields] AS titles
    FROM csv_lines AS line
    JOIN csv_lines AS header ON header.file_name = line.file_name AND header.is_header
    WHERE NOT line.is_header AND line.line_text <> ''
), texts AS (
    SELECT *,
           len(fields) = len(titles) AND NOT unclosed AS well_formed,
           fields[list_position(titles, 'order_id')] AS order_id,
           nullif(fields[list_position(titles, 'customer_id')], '') AS customer_id,
           fields[list_position(titles, 'order_date')] AS date_text,
           [fields[list_position(titles, title)]
            FOR title IN ['total_amount', 'sales', 'amount'] IF title IN titles] AS amounts,
           [fields[list_position(titles, title)]
            FOR title IN ['payment_method', 'payment method', 'paymentmode', 'payment_mode'] IF title IN titles]
               AS mechanisms
    FROM titled
), numeric_texts AS (
    SELECT *,
           [amounts[1],
            list_filter(amounts, lambda text: text <> '')[1],
            fields[list_position(titles, 'quantity')],
            fields[list_position(titles, 'rating')]] AS written
    FROM texts
)
SELECT *, numbers[1] AS total_amount, numbers[2] AS first_filled_amount, numbers[3] AS quantity, numbers[4] AS rating
FROM (
    SELECT *,
           [try_cast(regexp_extract(trim(translate(text, ',₹', ''), ' '), '^-?\d+(\.\d+)?$') AS DOUBLE)
            FOR text IN written] AS numbers
    FROM numeric_texts
)
