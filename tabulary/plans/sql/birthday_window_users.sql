-- City 1 users whose birthday falls within three days of 2021-12-30 (29 February on 28 February).
WITH u AS (SELECT user_id, CASE WHEN regexp_full_match(birth_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN CAST(try_strptime(birth_date, '%Y-%m-%d') AS DATE) END AS b FROM app_users WHERE city_id = 1),
c AS (SELECT user_id, b, y FROM u, (VALUES (2020), (2021), (2022)) t(y) WHERE b IS NOT NULL AND b <= DATE '2021-12-30'),
d AS (
    SELECT user_id,
           (CASE WHEN month(b) = 2 AND day(b) = 29 AND NOT ((y % 4 = 0 AND y % 100 <> 0) OR y % 400 = 0)
                 THEN make_date(y, 2, 28) ELSE make_date(y, month(b), day(b)) END) - DATE '2021-12-30' AS delta
    FROM c
), r AS (
    SELECT user_id, delta, row_number() OVER (PARTITION BY user_id ORDER BY abs(delta), delta DESC) AS rn
    FROM d WHERE abs(delta) <= 3
)
SELECT user_id, CAST(delta AS INTEGER) AS days_until FROM r WHERE rn = 1
