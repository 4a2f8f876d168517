-- Spellings of a restaurant's name and the most reported one.
WITH n AS (
    SELECT cafe_name AS name, count(*) AS reports,
           trim(regexp_replace(lower(cafe_name), '[\s\v\x{85}\p{Z}]+', ' ', 'g')) AS spelling
    FROM cafe_reports WHERE cafe_name IS NOT NULL GROUP BY 1
    HAVING bool_or(type IN ('coffee_shop', 'restaurant', 'bar', 'pizzeria'))
)
SELECT name, first_value(name) OVER (PARTITION BY spelling ORDER BY reports DESC, name) AS main_name, reports FROM n
