-- First and last report date per restaurant and manager.
WITH elig AS (
    SELECT * FROM cafe_reports
    WHERE cafe_name IS NOT NULL AND type IN ('coffee_shop', 'restaurant', 'bar', 'pizzeria')
), rest AS (
    SELECT cafe_name AS name, type AS restaurant_type, longitude, latitude
    FROM (SELECT *, row_number() OVER (PARTITION BY cafe_name
                 ORDER BY report_date ASC NULLS LAST, type, longitude ASC NULLS LAST, latitude ASC NULLS LAST) AS rn
          FROM elig)
    WHERE rn = 1
)
SELECT cafe_name AS restaurant_name, manager AS manager_name, manager_phone,
       min(report_date) AS start_date, max(report_date) AS end_date
FROM cafe_reports
WHERE manager IS NOT NULL AND manager_phone IS NOT NULL AND cafe_name IN (SELECT name FROM rest)
GROUP BY 1, 2, 3
