-- Sales and customers per city and day, from all orders at once.
WITH placed AS (SELECT *, CAST(order_dt AS DATE) AS day FROM food_orders),
     first_days AS (SELECT user_id, min(day) AS first_day FROM placed GROUP BY user_id),
     daily AS (
         SELECT day AS report_date, city_id, count(*) AS orders, sum(final_cost) AS revenue,
                count(DISTINCT user_id) AS customers,
                count(DISTINCT CASE WHEN first_day = day THEN user_id END) AS new_customers
         FROM placed JOIN first_days USING (user_id)
         WHERE city_id IS NOT NULL
         GROUP BY ALL)
SELECT *, sum(revenue) OVER (PARTITION BY city_id, date_trunc('month', report_date) ORDER BY report_date) AS month_revenue
FROM daily
QUALIFY report_date BETWEEN DATE '2021-12-25' AND DATE '2021-12-31'
