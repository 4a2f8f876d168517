-- Users with birth_date as a DATE (NULL unless exactly a valid yyyy-MM-dd).
SELECT user_id, first_name, last_name, city_id, gender,
       CASE WHEN regexp_full_match(birth_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN CAST(try_strptime(birth_date, '%Y-%m-%d') AS DATE) END AS birth_date
FROM app_users
