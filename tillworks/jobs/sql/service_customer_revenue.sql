-- The whole service rollup.
SELECT * FROM service_rollup
