-- City 1's never-paid orders.
SELECT count(*) AS n FROM food_orders o
LEFT JOIN (SELECT order_id FROM order_statuses WHERE status_id = 2) p ON p.order_id = o.order_id
WHERE o.city_id = 1 AND p.order_id IS NULL
