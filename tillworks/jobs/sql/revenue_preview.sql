-- The first 300 customers of the service rollup.
SELECT (row_number() OVER (ORDER BY customer_id NULLS LAST))::INT AS row_no, * FROM service_rollup QUALIFY row_no <= 300
