-- A stint ends when only another manager reports between two dates of a manager.
WITH d AS (
    SELECT DISTINCT cafe_name AS r, manager AS m, manager_phone AS p, report_date AS day FROM cafe_reports
    WHERE manager IS NOT NULL AND manager_phone IS NOT NULL AND report_date IS NOT NULL AND cafe_name IN
          (SELECT cafe_name FROM cafe_reports WHERE type IN ('coffee_shop', 'restaurant', 'bar', 'pizzeria'))
), prev AS (SELECT *, lag(day) OVER (PARTITION BY r, m, p ORDER BY day) AS before FROM d),
cut AS (SELECT *, EXISTS (SELECT 1 FROM d x WHERE x.r = prev.r AND x.day > before AND x.day < prev.day) AS is_new FROM prev),
numbered AS (SELECT *, count(*) FILTER (is_new) OVER (PARTITION BY r, m, p ORDER BY day) AS s FROM cut)
SELECT r AS restaurant_name, m AS manager_name, p AS manager_phone, min(day) AS start_date, max(day) AS end_date
FROM numbered GROUP BY r, m, p, s
