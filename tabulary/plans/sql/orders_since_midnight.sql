-- Orders strictly after 2021-12-30 00:00.
SELECT order_id FROM food_orders WHERE order_dt > TIMESTAMP '2021-12-30 00:00:00'
