-- Orders and never-paid orders per city.
SELECT city_id, count(*) AS orders,
       count(*) FILTER (WHERE order_id NOT IN (SELECT order_id FROM order_statuses WHERE status_id = 2)) AS unpaid_orders
FROM food_orders WHERE city_id IS NOT NULL GROUP BY city_id
