-- Restaurants strictly inside each default district, zeros kept.
WITH elig AS (
    SELECT * FROM cafe_reports
    WHERE cafe_name IS NOT NULL AND type IN ('coffee_shop', 'restaurant', 'bar', 'pizzeria')
), rest AS (
    SELECT cafe_name AS name, type AS restaurant_type, longitude, latitude
    FROM (SELECT *, row_number() OVER (PARTITION BY cafe_name
                 ORDER BY report_date ASC NULLS LAST, type, longitude ASC NULLS LAST, latitude ASC NULLS LAST) AS rn
          FROM elig)
    WHERE rn = 1
), districts AS (
    SELECT 'district_' || i || '_' || j AS district_name,
           CAST(37.30 + 0.12 * i AS DOUBLE) AS x0, CAST(37.30 + 0.12 * (i + 1) AS DOUBLE) AS x1,
           CAST(55.50 + 0.08 * j AS DOUBLE) AS y0, CAST(55.50 + 0.08 * (j + 1) AS DOUBLE) AS y1
    FROM range(5) a(i), range(5) b(j)
), counts AS (
    SELECT d.district_name, count(r.name) AS restaurant_count
    FROM districts d LEFT JOIN rest r
      ON r.longitude > d.x0 AND r.longitude < d.x1 AND r.latitude > d.y0 AND r.latitude < d.y1
    GROUP BY d.district_name
)
SELECT district_name, CAST(restaurant_count AS BIGINT) AS restaurant_count FROM counts
