-- Orders per day and city, and how many of them ever reached each status.
WITH f AS (
    SELECT order_id,
           max(CASE WHEN status_id = 1 THEN 1 ELSE 0 END) AS created,
           max(CASE WHEN status_id = 2 THEN 1 ELSE 0 END) AS paid,
           max(CASE WHEN status_id = 3 THEN 1 ELSE 0 END) AS cooking,
           max(CASE WHEN status_id = 4 THEN 1 ELSE 0 END) AS delivering,
           max(CASE WHEN status_id = 5 THEN 1 ELSE 0 END) AS delivered,
           max(CASE WHEN status_id = 6 THEN 1 ELSE 0 END) AS cancelled
    FROM order_statuses GROUP BY order_id
)
SELECT CAST(o.order_dt AS DATE) AS order_date, o.city_id, count(*) AS orders,
       CAST(sum(coalesce(f.created, 0)) AS BIGINT) AS created, CAST(sum(coalesce(f.paid, 0)) AS BIGINT) AS paid,
       CAST(sum(coalesce(f.cooking, 0)) AS BIGINT) AS cooking,
       CAST(sum(coalesce(f.delivering, 0)) AS BIGINT) AS delivering,
       CAST(sum(coalesce(f.delivered, 0)) AS BIGINT) AS delivered,
       CAST(sum(coalesce(f.cancelled, 0)) AS BIGINT) AS cancelled
FROM food_orders o LEFT JOIN f ON f.order_id = o.order_id
WHERE o.city_id IS NOT NULL
GROUP BY 1, 2
