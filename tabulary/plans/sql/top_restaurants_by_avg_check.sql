-- Top three restaurants per type by unrounded mean check; mean rounded half up in integer cents.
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
), means AS (
    SELECT f.restaurant_name, r.restaurant_type,
           CAST(sum(CAST(f.avg_check * 100 AS HUGEINT)) AS HUGEINT) AS cents, count(f.avg_check) AS c
    FROM fact f JOIN rest r ON r.name = f.restaurant_name
    GROUP BY f.restaurant_name, r.restaurant_type
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY restaurant_type
              ORDER BY (CASE WHEN c > 0 THEN CAST(cents AS DOUBLE) / c END) DESC NULLS FIRST, restaurant_name) AS rn
    FROM means
)
SELECT restaurant_name, restaurant_type,
       CAST(CASE WHEN c > 0 THEN CAST((2 * cents + c) // (2 * c) AS DOUBLE) / 100 END AS DECIMAL(18,2)) AS avg_check
FROM ranked WHERE rn <= 3
