-- City 1 users born within three days of 2021-12-30.
WITH u AS (SELECT *, CASE WHEN regexp_full_match(birth_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN CAST(try_strptime(birth_date, '%Y-%m-%d') AS DATE) END AS b FROM app_users)
SELECT user_id, CAST(DATE '2021-12-30' - b AS INTEGER) AS days FROM u
WHERE city_id = 1 AND b BETWEEN DATE '2021-12-27' AND DATE '2022-01-02'
