-- Daily sales per restaurant, keys with conflicting checks left out.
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
)
SELECT date, restaurant_name, avg_check FROM fact
