-- The order rows with a known customer and product whose four dates are each missing or real.
WITH joined AS (
    SELECT o.* EXCLUDE (file_row),
           c.* EXCLUDE (customer_id, file_row, source_rows)
               RENAME (age AS customer_master_age, age_group AS customer_master_age_group,
                       city AS customer_master_city, state AS customer_master_state,
                       total_orders AS customer_master_total_orders, total_spent AS customer_master_total_spent),
           p.* EXCLUDE (product_id, file_row)
    FROM shop_orders AS o
    JOIN first_customers AS c ON c.customer_id = o.customer_id
    JOIN first_products AS p ON p.product_id = o.product_id
)
SELECT * REPLACE (try_cast(order_date AS DATE) AS order_date,
                  try_cast(delivery_date AS DATE) AS delivery_date,
                  try_cast(date_of_birth AS DATE) AS date_of_birth,
                  try_cast(registration_date AS DATE) AS registration_date,
                  if(isnan(unit_price), NULL, unit_price) AS unit_price,
                  if(isnan(order_value), NULL, order_value) AS order_value,
                  if(isnan(shipping_cost), NULL, shipping_cost) AS shipping_cost,
                  if(isnan(coupon_discount), NULL, coupon_discount) AS coupon_discount,
                  if(isnan(total_amount), NULL, total_amount) AS total_amount,
                  if(isnan(rating), NULL, rating) AS rating,
                  if(isnan(original_price), NULL, original_price) AS original_price,
                  if(isnan(discount_amount), NULL, discount_amount) AS discount_amount,
                  if(isnan(selling_price), NULL, selling_price) AS selling_price,
                  if(isnan(weight_kg), NULL, weight_kg) AS weight_kg,
                  if(isnan(avg_rating), NULL, avg_rating) AS avg_rating)
FROM joined
WHERE list_bool_and([coalesce(text, '') = coalesce(try_cast(text AS DATE)::VARCHAR, '')
                     FOR text IN [order_date, delivery_date, date_of_birth, registration_date]])
