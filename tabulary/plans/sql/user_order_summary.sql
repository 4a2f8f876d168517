-- Orders, spend and first/last order time per registered user.
SELECT u.user_id, count(o.order_id) AS orders, CAST(sum(o.final_cost) AS DECIMAL(28,2)) AS spent,
       min(o.order_dt) AS first_order, max(o.order_dt) AS last_order
FROM app_users u LEFT JOIN food_orders o ON o.user_id = u.user_id
GROUP BY u.user_id
