-- Pizzerias listing the most pizzas, ties kept.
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
    SELECT cafe_name, menu FROM cafe_menus
    WHERE cafe_name IN (SELECT name FROM rest) AND json_valid(menu) AND json_type(menu) = 'OBJECT'
), cats AS (
    SELECT d.cafe_name, c.key AS category, c.value AS body
    FROM docs d, json_each(d.menu) c
    WHERE json_type(c.value) = 'OBJECT'
), raw AS (
    SELECT cats.cafe_name, cats.category, e.key AS dish,
           CASE WHEN json_type(e.value) = 'VARCHAR'
                THEN regexp_replace(json_extract_string(e.value, '$'), '^\s+|\s+$', '', 'g')
                WHEN json_type(e.value) IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN CAST(e.value AS VARCHAR)
           END AS txt
    FROM cats, json_each(cats.body) e
), items AS (
    SELECT cafe_name AS restaurant_name, category, dish,
           CASE WHEN regexp_full_match(txt, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)')
                THEN CAST(round(CAST(txt AS DECIMAL(38,10)), 2) AS DECIMAL(18,2)) END AS price
    FROM raw
), pizzas AS (
    SELECT i.* FROM items i JOIN rest r ON r.name = i.restaurant_name
    WHERE r.restaurant_type = 'pizzeria' AND i.category = 'Пицца'
), counts AS (SELECT restaurant_name, count(*) AS pizza_count FROM pizzas GROUP BY 1)
SELECT restaurant_name, pizza_count FROM counts WHERE pizza_count = (SELECT max(pizza_count) FROM counts)
