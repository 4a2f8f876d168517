-- One row per restaurant: type and point from its earliest eligible report.
WITH elig AS (
    SELECT * FROM cafe_reports
    WHERE cafe_name IS NOT NULL AND type IN ('coffee_shop', 'restaurant', 'bar', 'pizzeria')
), rest AS (
    SELECT cafe_name AS name, type AS restaurant_type, longitude, latitude
    FROM (SELECT *, row_number() OVER (PARTITION BY cafe_name
                 ORDER BY report_date ASC NULLS LAST, type, longitude ASC NULLS LAST, latitude ASC NULLS LAST) AS rn
          FROM elig)
    WHERE rn = 1
), h AS (SELECT r.*, md5(r.name) AS x FROM rest r)
SELECT substr(x, 1, 8) || '-' || substr(x, 9, 4) || '-' || substr(x, 13, 4) || '-' || substr(x, 17, 4)
       || '-' || substr(x, 21, 12) AS restaurant_uuid, name, restaurant_type, longitude, latitude
FROM h
