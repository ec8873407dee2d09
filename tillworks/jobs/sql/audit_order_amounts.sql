-- The order rows whose amount is missing, cannot be checked, or departs from their own figures.
WITH figures AS (
    SELECT file_row, order_id, quantity,
           if(isfinite(unit_price), unit_price, NULL) AS price,
           if(isfinite(order_value), order_value, NULL) AS stated_value,
           if(isfinite(shipping_cost), shipping_cost, NULL) AS shipping,
           if(isfinite(coupon_discount), coupon_discount, NULL) AS coupon,
           if(isfinite(total_amount), total_amount, NULL) AS total,
           quantity * price + shipping - coupon AS expected_amount
    FROM shop_orders
)
SELECT file_row, order_id,
       CASE WHEN total IS NULL THEN 'no_amount'
            WHEN expected_amount IS NULL OR stated_value IS NULL THEN 'not_checkable'
            WHEN abs(stated_value - quantity * price) > 0.005 THEN 'value_differs'
            WHEN abs(total - expected_amount) > 0.005 THEN 'total_differs' END AS finding,
       total AS total_amount, expected_amount, count(*) AS copies
FROM figures
WHERE finding IS NOT NULL
GROUP BY ALL
