-- Order lines priced at the version valid on the order's day (latest begin, then highest price).
WITH lines AS (
    SELECT i.order_id, i.item, i."count", CAST(o.order_dt AS DATE) AS order_date
    FROM order_items i JOIN food_orders o ON o.order_id = i.order_id
), pairs AS (SELECT DISTINCT item, order_date FROM lines),
best AS (
    SELECT p.item, p.order_date, dp.price,
           row_number() OVER (PARTITION BY p.item, p.order_date ORDER BY dp.date_begin DESC, dp.price DESC) AS rn
    FROM pairs p JOIN dishes_prices dp
      ON dp.dishes_id = p.item AND dp.date_begin <= p.order_date AND (dp.date_end IS NULL OR dp.date_end >= p.order_date)
)
SELECT l.order_id, l.item, l."count" AS count, l.order_date, b.price AS unit_price,
       CAST(b.price * l."count" AS DECIMAL(29,2)) AS line_total
FROM lines l LEFT JOIN best b ON b.item = l.item AND b.order_date = l.order_date AND b.rn = 1
