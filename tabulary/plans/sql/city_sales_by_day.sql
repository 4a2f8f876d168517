-- Cities ranked by revenue for every day.
WITH t AS (
    SELECT CAST(order_dt AS DATE) AS order_date, city_id, CAST(sum(final_cost) AS DECIMAL(28,2)) AS total
    FROM food_orders WHERE city_id IS NOT NULL GROUP BY 1, 2
)
SELECT order_date, city_id, CAST(row_number() OVER (PARTITION BY order_date ORDER BY total DESC, city_id) AS INTEGER) AS rank,
       total
FROM t
