-- Partner statements per month, each line at the newest price valid on its day.
WITH lines AS (
    SELECT i.*, o.order_dt::DATE AS day, d.rest_id,
           (SELECT max({'b': p.date_begin, 'p': p.price}).p FROM dishes_prices p
            WHERE p.dishes_id = i.item AND p.date_begin <= o.order_dt::DATE
              AND (p.date_end IS NULL OR p.date_end >= o.order_dt::DATE)) AS price
    FROM order_items i JOIN food_orders o USING (order_id) JOIN dishes d ON d.object_id = i.item
)
SELECT rest_id AS partner_id, any_value(p.chain) AS partner_name, date_trunc('month', day)::DATE AS month,
       count(DISTINCT order_id) AS orders, coalesce(sum("count"), 0) AS units,
       coalesce(sum(price * "count"), 0) AS sales, count(*) FILTER (price IS NULL) AS unpriced_lines
FROM lines LEFT JOIN partners p ON p.id = rest_id GROUP BY rest_id, 3
