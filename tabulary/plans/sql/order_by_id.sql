-- Time of order 153.
SELECT order_dt FROM food_orders WHERE order_id = 153
