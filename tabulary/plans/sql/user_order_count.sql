-- Orders of the busiest user.
SELECT count(*) AS n FROM food_orders WHERE user_id = (SELECT user_id FROM food_orders GROUP BY user_id ORDER BY count(*) DESC, user_id LIMIT 1)
