-- Dish names of items selling above the mean item total.
WITH t AS (SELECT item, sum("count") AS total FROM order_items GROUP BY item),
s AS (SELECT sum(total) AS st, count(*) AS ni FROM t)
SELECT d.name, CAST(sum(t.total) AS BIGINT) AS orders_quantity
FROM t JOIN dishes d ON d.object_id = t.item CROSS JOIN s
WHERE t.total * s.ni > s.st
GROUP BY d.name
ORDER BY orders_quantity DESC
