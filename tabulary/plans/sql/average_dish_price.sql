-- Mean price valid on 2021-06-15 of the dishes of the partner of dish 1.
SELECT CAST(avg(dp.price) AS DOUBLE) AS avg_price
FROM dishes_prices dp JOIN dishes d ON d.object_id = dp.dishes_id
WHERE contains(d.rest_id, (SELECT rest_id FROM dishes WHERE object_id = 1))
  AND dp.date_begin <= DATE '2021-06-15' AND (dp.date_end >= DATE '2021-06-15' OR dp.date_end IS NULL)
