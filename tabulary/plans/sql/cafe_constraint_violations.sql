-- Rule violations of the report feed.
WITH v AS (
    SELECT 'null_cafe_name' AS rule, '' AS key, count(*) AS n FROM cafe_reports WHERE cafe_name IS NULL
    UNION ALL
    SELECT 'null_report_date', coalesce(cafe_name, ''), count(*) FROM cafe_reports WHERE report_date IS NULL GROUP BY 2
    UNION ALL
    SELECT 'bad_type', type, count(*) FROM cafe_reports
    WHERE type IS NOT NULL AND type NOT IN ('coffee_shop', 'restaurant', 'bar', 'pizzeria') GROUP BY 2
    UNION ALL
    SELECT 'null_type', coalesce(cafe_name, ''), count(*) FROM cafe_reports WHERE type IS NULL GROUP BY 2
    UNION ALL
    SELECT 'repeated_row', k, sum(m - 1) FROM (
        SELECT coalesce(cafe_name, '') AS k, count(*) AS m FROM cafe_reports
        GROUP BY report_date, cafe_name, type, avg_check, manager, manager_phone, longitude, latitude
        HAVING count(*) > 1) GROUP BY k
    UNION ALL
    SELECT 'conflicting_check', cafe_name || '|' || strftime(report_date, '%Y-%m-%d'), count(*)
    FROM cafe_reports WHERE cafe_name IS NOT NULL AND report_date IS NOT NULL
    GROUP BY cafe_name, report_date
    HAVING NOT (count(avg_check) = 0 OR (count(avg_check) = count(*) AND min(avg_check) = max(avg_check)))
)
SELECT rule, key, CAST(n AS BIGINT) AS n FROM v WHERE n > 0
