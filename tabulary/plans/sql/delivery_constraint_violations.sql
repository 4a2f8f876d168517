-- Declared constraints of orders and statuses.
WITH v AS (
    SELECT 'food_orders' AS "table", 'order_id_unique' AS rule, coalesce(CAST(order_id AS VARCHAR), '') AS key, count(*) AS n
    FROM food_orders GROUP BY order_id HAVING count(*) > 1
    UNION ALL
    SELECT 'food_orders', 'city_id_not_null', '', count(*) FROM food_orders WHERE city_id IS NULL HAVING count(*) > 0
    UNION ALL
    SELECT 'food_orders', 'device_type_known', device_type, count(*) FROM food_orders
    WHERE device_type NOT IN ('Mobile', 'Desktop', 'Tablet') GROUP BY device_type
    UNION ALL
    SELECT 'order_statuses', 'status_id_known', CAST(status_id AS VARCHAR), count(*) FROM order_statuses
    WHERE status_id NOT IN (1, 2, 3, 4, 5, 6) GROUP BY status_id
    UNION ALL
    SELECT 'order_statuses', 'order_exists', CAST(order_id AS VARCHAR), count(*) FROM order_statuses
    WHERE order_id NOT IN (SELECT order_id FROM food_orders) GROUP BY order_id
)
SELECT "table", rule, key, CAST(n AS BIGINT) AS n FROM v
