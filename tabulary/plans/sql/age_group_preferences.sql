-- Spicy, fish and meat line shares per age band over orders before 2021-10-01.
WITH u AS (SELECT user_id, CASE WHEN regexp_full_match(birth_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN CAST(try_strptime(birth_date, '%Y-%m-%d') AS DATE) END AS b FROM app_users),
lines AS (
    SELECT u.b, DATE '2021-10-01' AS a, d.spicy, d.fish, d.meat
    FROM food_orders o JOIN u ON u.user_id = o.user_id JOIN order_items i ON i.order_id = o.order_id
    JOIN dishes d ON d.object_id = i.item
    WHERE o.order_dt < TIMESTAMP '2021-10-01 00:00:00'
), aged AS (SELECT *, year(a) - year(b) - CASE
        WHEN b <= a AND (month(a) < month(b) OR (month(a) = month(b) AND day(a) < day(b))) THEN 1
        WHEN b > a AND (month(a) > month(b) OR (month(a) = month(b) AND day(a) > day(b))) THEN -1
        ELSE 0 END AS age FROM lines),
g AS (
    SELECT CASE WHEN age BETWEEN 0 AND 20 THEN '0-20' WHEN age BETWEEN 20 AND 30 THEN '20-30'
            WHEN age BETWEEN 30 AND 40 THEN '30-40' ELSE '40-100' END AS age_group, count(*) AS n, count(*) FILTER (WHERE spicy = 1) AS s,
           count(*) FILTER (WHERE fish = 1) AS f, count(*) FILTER (WHERE meat = 1) AS m
    FROM aged GROUP BY 1
)
SELECT DATE '2021-09-30' AS report_date, age_group, CAST(CAST((20000 * s + n) // (2 * n) AS DOUBLE) / 100 AS DECIMAL(5,2)) AS spicy_percentage,
       CAST(CAST((20000 * f + n) // (2 * n) AS DOUBLE) / 100 AS DECIMAL(5,2)) AS fish_percentage, CAST(CAST((20000 * m + n) // (2 * n) AS DOUBLE) / 100 AS DECIMAL(5,2)) AS meat_percentage
FROM g
