-- Delivered orders per day and city, with mean and longest minutes to the first delivered status.
WITH d AS (SELECT order_id, min(status_dt) AS delivered_at FROM order_statuses WHERE status_id = 5 GROUP BY order_id)
SELECT CAST(o.order_dt AS DATE) AS order_date, o.city_id, count(*) AS delivered_orders,
       avg(epoch_us(d.delivered_at) - epoch_us(o.order_dt)) / 60e6 AS avg_minutes,
       max(epoch_us(d.delivered_at) - epoch_us(o.order_dt)) / 60e6 AS max_minutes
FROM food_orders o JOIN d ON d.order_id = o.order_id
WHERE o.city_id IS NOT NULL
GROUP BY 1, 2
