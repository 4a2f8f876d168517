-- Every day of the range is checked for a price that differs from the day before.
WITH daily AS (
    SELECT p.dishes_id AS dish_id, d.day::DATE AS day, arg_max(p.price, (p.date_begin, p.price)) AS price
    FROM dishes_prices p, generate_series(TIMESTAMP '2021-04-28', TIMESTAMP '2021-12-04', INTERVAL 1 DAY) d(day)
    WHERE p.date_begin <= d.day AND (p.date_end IS NULL OR p.date_end >= d.day) GROUP BY 1, 2
), changes AS (
    SELECT b.dish_id, b.day AS changed_on, a.price AS old_price, b.price AS new_price
    FROM daily a JOIN daily b ON a.dish_id = b.dish_id AND b.day = a.day + 1 AND a.price <> b.price
), sold AS (
    SELECT i.item, o.order_dt::DATE AS day, i."count" AS units FROM order_items i JOIN food_orders o USING (order_id)
)
SELECT c.dish_id, c.changed_on, c.old_price, c.new_price,
       coalesce(sum(s.units) FILTER (s.day < c.changed_on), 0) AS units_before,
       coalesce(sum(s.units) FILTER (s.day >= c.changed_on), 0) AS units_after
FROM changes c LEFT JOIN sold s ON s.item = c.dish_id AND s.day >= c.changed_on - 28 AND s.day < c.changed_on + 28
GROUP BY ALL
