-- Cities ranked by revenue on 2021-06-01.
WITH t AS (
    SELECT city_id, CAST(sum(final_cost) AS DECIMAL(28,2)) AS total FROM food_orders
    WHERE order_dt >= TIMESTAMP '2021-06-01 00:00:00' AND order_dt < TIMESTAMP '2021-06-02 00:00:00'
      AND city_id IS NOT NULL
    GROUP BY city_id
)
SELECT CAST(row_number() OVER (ORDER BY total DESC, city_id) AS INTEGER) AS rank, city_id, total FROM t
