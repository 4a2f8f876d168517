-- Orders without a delivered or cancelled status within 90 minutes.
SELECT o.order_id, o.city_id, o.order_dt,
       (SELECT min(s.status_dt) FROM order_statuses s WHERE s.order_id = o.order_id AND s.status_id = 5) AS delivered_dt
FROM food_orders o
WHERE NOT EXISTS (SELECT 1 FROM order_statuses s WHERE s.order_id = o.order_id AND s.status_id IN (5, 6)
                  AND s.status_dt <= o.order_dt + INTERVAL 90 MINUTE)
