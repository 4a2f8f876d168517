-- Orders and revenue per day and city.
SELECT CAST(order_dt AS DATE) AS order_date, city_id, count(*) AS orders,
       CAST(sum(final_cost) AS DECIMAL(28,2)) AS revenue
FROM food_orders WHERE city_id IS NOT NULL GROUP BY 1, 2
