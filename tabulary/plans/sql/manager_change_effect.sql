-- Mean check of each stint and of the stint before it at the restaurant.
WITH rest AS (
    SELECT DISTINCT cafe_name FROM cafe_reports
    WHERE cafe_name IS NOT NULL AND type IN ('coffee_shop', 'restaurant', 'bar', 'pizzeria')
), d AS (
    SELECT DISTINCT cafe_name AS r, manager AS m, manager_phone AS p, report_date AS day FROM cafe_reports
    WHERE manager IS NOT NULL AND manager_phone IS NOT NULL AND report_date IS NOT NULL AND cafe_name IN (FROM rest)
), prev AS (SELECT *, lag(day) OVER (PARTITION BY r, m, p ORDER BY day) AS before FROM d),
cut AS (SELECT *, EXISTS (SELECT 1 FROM d x WHERE x.r = prev.r AND x.day > before AND x.day < prev.day) AS is_new FROM prev),
numbered AS (SELECT *, count(*) FILTER (is_new) OVER (PARTITION BY r, m, p ORDER BY day) AS s FROM cut),
stints AS (SELECT r, m, p, min(day) AS b, max(day) AS e FROM numbered GROUP BY r, m, p, s),
fact AS (
    SELECT cafe_name AS r, report_date AS day, any_value(avg_check) AS c FROM cafe_reports
    WHERE report_date IS NOT NULL AND cafe_name IN (FROM rest)
    GROUP BY 1, 2 HAVING count(DISTINCT coalesce(avg_check::VARCHAR, 'none')) = 1
), means AS (
    SELECT s.*, (SELECT (2 * sum((c * 100)::HUGEINT) + count(c)) // (2 * count(c)) / 100 FROM fact f WHERE f.r = s.r AND f.day BETWEEN s.b AND s.e) AS mean
    FROM stints s
), paired AS (
    SELECT *, lag(m) OVER w AS pm, lag(p) OVER w AS pp, lag(mean) OVER w AS before FROM means
    WINDOW w AS (PARTITION BY r ORDER BY b, e, m, p)
)
SELECT r AS restaurant_name, m AS manager_name, p AS manager_phone, b AS start_date, pm AS prev_manager_name,
       pp AS prev_manager_phone, mean AS avg_check, before AS prev_avg_check,
       CASE WHEN before <> 0 THEN round((mean - before) / before * 100, 2) END AS change_percentage
FROM paired WHERE pm IS NOT NULL
