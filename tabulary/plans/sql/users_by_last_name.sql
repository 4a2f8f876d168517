-- Users whose last name is among those of the 20 smallest user ids.
SELECT user_id, first_name FROM app_users
WHERE last_name IN (SELECT last_name FROM (SELECT last_name FROM app_users ORDER BY user_id LIMIT 20)
                    WHERE last_name IS NOT NULL)
ORDER BY user_id DESC
