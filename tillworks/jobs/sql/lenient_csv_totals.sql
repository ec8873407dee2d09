-- Totals over every data line, with defaults for what cannot be read.
SELECT coalesce(list_filter(mechanisms, lambda text: text <> '')[1], 'Unknown') AS mechanism,
       count(*) AS line_count,
       coalesce(sum(first_filled_amount), 0) AS revenue,
       count(*) - count(first_filled_amount) AS defaulted_amounts
FROM csv_orders
GROUP BY 1
