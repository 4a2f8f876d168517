-- Retention by month of first order.
WITH o AS (SELECT *, date_trunc('month', min(order_dt) OVER (PARTITION BY user_id))::DATE AS cohort_month FROM food_orders),
size AS (SELECT cohort_month, count(DISTINCT user_id) AS n FROM o GROUP BY 1)
SELECT cohort_month, date_diff('month', cohort_month, order_dt::DATE) AS months_later, count(DISTINCT user_id) AS customers,
       count(*) AS orders, sum(final_cost) AS revenue, count(DISTINCT user_id) / any_value(n) AS retention
FROM o JOIN size USING (cohort_month) GROUP BY 1, 2
