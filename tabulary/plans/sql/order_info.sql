-- The busiest user's orders with every status row at the order's latest status time.
SELECT o.order_id, o.order_dt, o.final_cost, s.status_id
FROM food_orders o JOIN order_statuses s ON s.order_id = o.order_id
WHERE o.user_id = (SELECT user_id FROM food_orders GROUP BY user_id ORDER BY count(*) DESC, user_id LIMIT 1)
  AND s.status_dt = (SELECT max(x.status_dt) FROM order_statuses x WHERE x.order_id = o.order_id)
