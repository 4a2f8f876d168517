-- City 4 users born on 31 December.
WITH u AS (SELECT *, CASE WHEN regexp_full_match(birth_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN CAST(try_strptime(birth_date, '%Y-%m-%d') AS DATE) END AS b FROM app_users)
SELECT user_id, first_name, last_name, city_id, gender FROM u
WHERE city_id = 4 AND day(b) = 31 AND month(b) = 12
