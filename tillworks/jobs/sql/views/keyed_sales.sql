-- Every order row with its log key and the version-5 UUID of its order id.
SELECT * EXCLUDE (digest),
       coalesce(customer_id, '') AS msg_key,
       concat_ws('-', digest[1:8], digest[9:12], '5' || digest[14:16],
                 lower(hex(8 + ('0x' || digest[17])::INT % 4)) || digest[18:20], digest[21:32]) AS event_id
FROM (SELECT *, sha1(unhex('7782aac0a2224e39b4c2579a4e050aed') || encode(order_id)) AS digest FROM sales)
