-- Five most frequent companions of each dish.
WITH basket AS (SELECT DISTINCT order_id, item FROM order_items WHERE item IN (SELECT object_id FROM dishes)),
pairs AS (SELECT a.item AS dish_id, b.item AS companion_id, count(*) AS orders_together
          FROM basket a JOIN basket b ON a.order_id = b.order_id AND a.item <> b.item GROUP BY 1, 2)
SELECT dish_id, row_number() OVER (PARTITION BY dish_id ORDER BY orders_together DESC, companion_id) AS rank,
       companion_id, orders_together,
       orders_together / (SELECT count(*) FROM basket WHERE item = dish_id) AS share
FROM pairs QUALIFY rank <= 5
