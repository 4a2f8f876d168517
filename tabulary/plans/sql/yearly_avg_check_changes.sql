-- Yearly rounded mean per restaurant (2023 excluded) and change against the previous year present.
WITH elig AS (
    SELECT * FROM cafe_reports
    WHERE cafe_name IS NOT NULL AND type IN ('coffee_shop', 'restaurant', 'bar', 'pizzeria')
), rest AS (
    SELECT cafe_name AS name, type AS restaurant_type, longitude, latitude
    FROM (SELECT *, row_number() OVER (PARTITION BY cafe_name
                 ORDER BY report_date ASC NULLS LAST, type, longitude ASC NULLS LAST, latitude ASC NULLS LAST) AS rn
          FROM elig)
    WHERE rn = 1
), keyed AS (
    SELECT report_date, cafe_name, min(avg_check) AS lo, max(avg_check) AS hi,
           count(avg_check) AS filled, count(*) AS n
    FROM cafe_reports
    WHERE cafe_name IS NOT NULL AND report_date IS NOT NULL AND cafe_name IN (SELECT name FROM rest)
    GROUP BY report_date, cafe_name
), fact AS (
    SELECT report_date AS date, cafe_name AS restaurant_name, lo AS avg_check
    FROM keyed WHERE filled = 0 OR (filled = n AND lo = hi)
), yearly AS (
    SELECT CAST(year(f.date) AS INTEGER) AS year, f.restaurant_name, r.restaurant_type,
           CAST(sum(CAST(f.avg_check * 100 AS HUGEINT)) AS HUGEINT) AS cents, count(f.avg_check) AS c
    FROM fact f JOIN rest r ON r.name = f.restaurant_name
    WHERE year(f.date) <> 2023
    GROUP BY 1, 2, 3
), rounded AS (
    SELECT year, restaurant_name, restaurant_type,
           CASE WHEN c > 0 THEN CAST((2 * cents + c) // (2 * c) AS HUGEINT) END AS a
    FROM yearly
), lagged AS (
    SELECT *, lag(a) OVER (PARTITION BY restaurant_name ORDER BY year) AS p FROM rounded
)
SELECT year, restaurant_name, restaurant_type,
       CAST(CAST(a AS DOUBLE) / 100 AS DECIMAL(18,2)) AS avg_check,
       CAST(CAST(p AS DOUBLE) / 100 AS DECIMAL(18,2)) AS prev_year_avg_check,
       CAST(CASE WHEN p IS NOT NULL AND p <> 0 AND a IS NOT NULL THEN
            CAST(sign((a - p) * p) * ((2 * abs((a - p) * 10000) + abs(p)) // (2 * abs(p))) AS DOUBLE) / 100
       END AS DECIMAL(18,2)) AS avg_check_change_percentage
FROM lagged
