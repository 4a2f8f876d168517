-- Restaurants with their valid menu documents in ascending order.
WITH elig AS (
    SELECT * FROM cafe_reports
    WHERE cafe_name IS NOT NULL AND type IN ('coffee_shop', 'restaurant', 'bar', 'pizzeria')
), rest AS (
    SELECT cafe_name AS name, type AS restaurant_type, longitude, latitude
    FROM (SELECT *, row_number() OVER (PARTITION BY cafe_name
                 ORDER BY report_date ASC NULLS LAST, type, longitude ASC NULLS LAST, latitude ASC NULLS LAST) AS rn
          FROM elig)
    WHERE rn = 1
), docs AS (
    SELECT cafe_name, list_sort(list(menu)) AS menu FROM cafe_menus
    WHERE cafe_name IS NOT NULL AND json_valid(menu) AND json_type(menu) = 'OBJECT'
    GROUP BY cafe_name
), h AS (SELECT r.*, md5(r.name) AS x FROM rest r)
SELECT substr(x, 1, 8) || '-' || substr(x, 9, 4) || '-' || substr(x, 13, 4) || '-' || substr(x, 17, 4)
       || '-' || substr(x, 21, 12) AS restaurant_uuid,
       h.name, h.restaurant_type, h.longitude, h.latitude, coalesce(d.menu, CAST([] AS VARCHAR[])) AS menu
FROM h LEFT JOIN docs d ON d.cafe_name = h.name
