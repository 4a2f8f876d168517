-- Broken price histories over distinct rows (repeats counted separately).
WITH d AS (SELECT DISTINCT dishes_id, price, date_begin, date_end FROM dishes_prices),
ok AS (SELECT * FROM d WHERE date_end IS NULL OR date_end >= date_begin),
v AS (
    SELECT 'several_open' AS rule, dishes_id, count(*) AS n FROM d WHERE date_end IS NULL
    GROUP BY dishes_id HAVING count(*) > 1
    UNION ALL
    SELECT 'no_open', dishes_id, 1 FROM d GROUP BY dishes_id HAVING count(*) FILTER (WHERE date_end IS NULL) = 0
    UNION ALL
    SELECT 'end_before_begin', dishes_id, count(*) FROM d WHERE date_end < date_begin GROUP BY dishes_id
    UNION ALL
    SELECT 'overlap', x.dishes_id, count(*) FROM ok x
    WHERE EXISTS (
        SELECT 1 FROM ok y
        WHERE y.dishes_id = x.dishes_id
          AND (y.price IS DISTINCT FROM x.price OR y.date_begin IS DISTINCT FROM x.date_begin
               OR y.date_end IS DISTINCT FROM x.date_end)
          AND y.date_begin <= coalesce(x.date_end, DATE '9999-12-31')
          AND x.date_begin <= coalesce(y.date_end, DATE '9999-12-31'))
    GROUP BY x.dishes_id
    UNION ALL
    SELECT 'unknown_dish', dishes_id, count(*) FROM d WHERE dishes_id NOT IN (SELECT object_id FROM dishes)
    GROUP BY dishes_id
    UNION ALL
    SELECT 'repeated_row', dishes_id, sum(m - 1) FROM (
        SELECT dishes_id, count(*) AS m FROM dishes_prices GROUP BY dishes_id, price, date_begin, date_end
        HAVING count(*) > 1)
    GROUP BY dishes_id
)
SELECT rule, dishes_id, CAST(n AS BIGINT) AS n FROM v WHERE n > 0
