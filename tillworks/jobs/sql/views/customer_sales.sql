-- The order rows that name a customer and a real day.
SELECT * FROM sales WHERE buyer_id IS NOT NULL AND order_day IS NOT NULL
