-- Referential and quantity violations across the delivery tables.
WITH v AS (
    SELECT 'orphan_status' AS rule, CAST(order_id AS VARCHAR) AS key, count(*) AS n FROM order_statuses
    WHERE order_id NOT IN (SELECT order_id FROM food_orders) GROUP BY 2
    UNION ALL
    SELECT 'orphan_item', CAST(order_id AS VARCHAR), count(*) FROM order_items
    WHERE order_id NOT IN (SELECT order_id FROM food_orders) GROUP BY 2
    UNION ALL
    SELECT 'unknown_dish', CAST(item AS VARCHAR), count(*) FROM order_items
    WHERE item NOT IN (SELECT object_id FROM dishes) GROUP BY 2
    UNION ALL
    SELECT 'unknown_user', user_id, count(*) FROM food_orders
    WHERE user_id NOT IN (SELECT user_id FROM app_users) GROUP BY 2
    UNION ALL
    SELECT 'order_without_status', CAST(order_id AS VARCHAR), 1 FROM food_orders
    WHERE order_id NOT IN (SELECT order_id FROM order_statuses)
    UNION ALL
    SELECT 'bad_count', CAST(order_id AS VARCHAR), count(*) FROM order_items
    WHERE "count" IS NULL OR "count" < 1 GROUP BY 2
    UNION ALL
    SELECT 'repeated_status_row', CAST(order_id AS VARCHAR), sum(m - 1) FROM (
        SELECT order_id, count(*) AS m FROM order_statuses GROUP BY order_id, status_id, status_dt HAVING count(*) > 1)
    GROUP BY 2
    UNION ALL
    SELECT 'repeated_item_row', CAST(order_id AS VARCHAR), sum(m - 1) FROM (
        SELECT order_id, count(*) AS m FROM order_items GROUP BY order_id, item, "count" HAVING count(*) > 1)
    GROUP BY 2
)
SELECT rule, key, CAST(n AS BIGINT) AS n FROM v WHERE n > 0
