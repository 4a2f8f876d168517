-- Largest and smallest payment for orders of city 2.
SELECT max(payment_sum) AS max_payment, min(payment_sum) AS min_payment FROM payments
WHERE order_id IN (SELECT order_id FROM food_orders WHERE city_id = 2)
